"""Reference SQL definitions of the queries.

Each definition is stored in the ``sql`` directory next to its query, targets DuckDB views named after the
input tables, and favours readability and correctness over performance. They never run on Spark: the tests
use them to verify the output of the Spark jobs on small datasets.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

# Calls to great_circle_km(lat, lon, lat, lon) in the SQL files take degrees and expand to the haversine formula.
_ARGUMENT_PATTERN = r"(degrees\([\w.]+\)|[\w.]+)"
_DISTANCE_CALL_PATTERN = re.compile(
    rf"great_circle_km\({', '.join([_ARGUMENT_PATTERN] * 4)}\)"
)
_HAVERSINE_TEMPLATE = r"(pow(sin(radians(\3 - \1) / 2), 2) + cos(radians(\1)) * cos(radians(\3)) * pow(sin(radians(\4 - \2) / 2), 2))"
_DISTANCE_TEMPLATE = f"(2 * 6371 * atan2(sqrt({_HAVERSINE_TEMPLATE}), sqrt(abs(1 - {_HAVERSINE_TEMPLATE}))))"


def definition(name: str) -> str:
    """Build the complete SQL statement for ``<package>.<file>``, such as ``plans.user_mart_day``.

    A file may declare dependencies with a ``-- uses: <package>.<file>, ...`` header. Each becomes a CTE named after its file.
    """
    ctes: dict[str, str] = {}

    def load_cte(qualified_name: str) -> None:
        if qualified_name not in ctes:
            package, stem = qualified_name.split(".")
            sql = (
                files(f"geotrail.{package}")
                .joinpath("sql", f"{stem}.sql")
                .read_text(encoding="utf-8")
            )
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    load_cte(dependency)
            ctes[qualified_name] = (
                f"{stem} AS (\n{_DISTANCE_CALL_PATTERN.sub(_DISTANCE_TEMPLATE, sql)})"
            )

    load_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name.split('.')[1]}"
