"""Entry point for ``python -m geotrail`` and for ``spark-submit``."""

from geotrail.cli import main

if __name__ == "__main__":
    main()
