-- uses: plans.zone_weekly_totals
-- The weighted zone mart of every month.
SELECT * FROM zone_weekly_totals WHERE week_reaction > 0 OR week_subscription > 0
