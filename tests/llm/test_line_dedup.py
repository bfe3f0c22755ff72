import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geotrail.llm import queries
from geotrail.llm.corpus import PAGES
from geotrail.llm.line_dedup import (
    insert_block_newlines,
    drop_site_boilerplate,
    extract_host,
)
from geotrail.llm.staging import MAX_BROADCAST_BYTES
from tests.llm.documents import (
    count_rows,
    create_df,
    generate_edge_case_texts,
    add_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, host string"


def brute_force_line_dedup(
    rows: list[tuple], max_ratio: float, min_pages: int
) -> Counter:
    distinct_pages = {(text or "", host) for _, text, host in rows}
    page_counts = Counter(host for _, host in distinct_pages)
    line_counts = Counter(
        (host, line) for text, host in distinct_pages for line in set(text.split("\n"))
    )
    boilerplate = {
        (host, line)
        for (host, line), count in line_counts.items()
        if line.encode().split()
        and count >= min_pages
        and count / page_counts[host] > max_ratio
    }
    results = Counter()
    for page_id, text, host in rows:
        lines = text.split("\n") if text else []
        retained_lines = [line for line in lines if (host, line) not in boilerplate]
        results[
            page_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize("broadcast_bytes", [1, 1 << 20])
def test_edge_cases_and_skewed_host_match_brute_force(
    spark, configure, low_limits, broadcast_bytes
):
    configure(MAX_BROADCAST_BYTES.key, broadcast_bytes)
    rng = random.Random(0)
    lines = ["", " ", "menu", "menu ", *(f"line {index}" for index in range(40))]
    hosts = rng.choices(["hot", "small", "tiny", None, ""], [30, 5, 1, 5, 5], k=200)
    rows = [
        (page_id, "\n".join(rng.choices(lines, k=rng.randint(0, 9))), host)
        for page_id, host in enumerate(hosts)
    ]
    rows += [(*row, "odd") for row in generate_edge_case_texts()]
    cleaned_df = drop_site_boilerplate(
        add_clashing_columns(create_df(spark, rows, SCHEMA)), F.col("host"), 0.09, 2
    )
    actual = count_rows(
        cleaned_df.where("site = 'mine'"), "doc_id", "text", "n_lines", "n_dropped"
    )
    assert actual == brute_force_line_dedup(rows, 0.09, 2)


def test_applies_line_frequency_thresholds_per_host(spark):
    rows = [
        (page_id, f"own {page_id}" + "\nfooter\nfooter" * (page_id < 5), "at the ratio")
        for page_id in range(50)
    ]
    rows += [
        (page_id, f"own {page_id}" + "\nfooter" * (page_id < 55), "above it")
        for page_id in range(50, 99)
    ]
    rows += [(page_id, "footer", "too few pages") for page_id in range(100, 104)]
    cleaned_df = drop_site_boilerplate(
        create_df(spark, rows, SCHEMA), F.col("host")
    ).where("n_dropped > 0")
    assert count_rows(cleaned_df, "doc_id", "text") == Counter(
        (page_id, f"own {page_id}") for page_id in range(50, 55)
    )


def test_duplicate_texts_count_as_one_page(spark):
    rows = [(page_id, f"own {page_id}\nfooter", "host") for page_id in range(4)]
    rows += [(page_id, "copied\nfooter", "host") for page_id in range(4, 20)]
    rows += [(page_id, "copied more often", "host") for page_id in range(20, 300)]
    cleaned_df = drop_site_boilerplate(create_df(spark, rows, SCHEMA), F.col("host"))
    assert count_rows(cleaned_df, "doc_id", "text") == Counter(
        (page_id, text.split("\n")[0]) for page_id, text, _ in rows
    )


def test_removes_rotating_footers_and_ads_but_keeps_articles(spark, tmp_path):
    # The site and its pages are synthetic.
    html = "<div class='ad'>Offer {}</div><p>Article {}</p><footer>Motto {}</footer>"
    rows = [
        (
            page_id,
            f"https://example.org/{page_id}",
            html.format(page_id % 60, page_id, page_id % 300),
        )
        for page_id in range(1500)
    ]
    create_df(spark, rows, PAGES.schema).write.parquet(str(tmp_path / "pages.parquet"))
    cleaned_rows = queries.pages_without_boilerplate(spark, str(tmp_path)).collect()
    assert Counter(row.text.strip() for row in cleaned_rows) == Counter(
        f"<p>Article {page_id}</p>" for page_id in range(1500)
    )


def test_extracts_hosts_and_splits_html_blocks(spark):
    # The username and password are dummy values.
    urls = {
        "https://me:pw@WWW.Example.org:80/a?b": "www.example.org",
        "http://[::1]/": "[::1]",
        "page.html": None,
    }
    assert spark.range(1).select(
        *(extract_host(F.lit(url)) for url in urls)
    ).first() == tuple(urls.values())
    html = "<nav><a>x</a></nav><P class='a'>one <b>two</b><br>three</P><pre>four</pre>"
    lines = (
        spark.range(1).select(insert_block_newlines(F.lit(html))).first()[0].split("\n")
    )
    assert lines == [
        "",
        "<nav><a>x</a></nav>",
        "<P class='a'>one <b>two</b>",
        "<br>three</P>",
        "<pre>four</pre>",
    ]


def test_empty_input_returns_empty_result(spark):
    assert drop_site_boilerplate(create_df(spark, [], SCHEMA), F.col("host")).isEmpty()


def test_pages_dataset_matches_brute_force(spark, medium_lake):
    pages_df = PAGES.read(spark, medium_lake).select(
        "page_id", insert_block_newlines(F.col("html")), extract_host(F.col("url"))
    )
    actual = count_rows(
        queries.pages_without_boilerplate(spark, medium_lake),
        "page_id",
        "text",
        "n_lines",
        "n_dropped",
    )
    assert actual == brute_force_line_dedup(pages_df.collect(), 0.001, 5) and sum(
        row[3] for row in actual
    ) > len(actual)
    raw_text, cleaned_text = (
        "\n".join(row[1] or "" for row in rows)
        for rows in (pages_df.collect(), actual.elements())
    )
    for tag, min_removed in {
        "<footer>": 250,
        '<div class="ad">': 250,
        "<li><a ": 1800,
    }.items():
        assert raw_text.count(tag) - cleaned_text.count(tag) >= min_removed
