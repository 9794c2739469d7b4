"""Web page jobs over ``pages`` (page_id, url, html)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators.udf import sql_function
from cairn.session import read_table

# Every leading run of path segments: '/a/b/c' -> ['/a', '/a/b', '/a/b/c'].
PATH_PREFIXES_BODY = """
  transform(sequence(2, size(split(p, '/', -1))),
            i -> array_join(slice(split(p, '/', -1), 1, i), '/'))
"""

URL_PREFIX_COUNTS_SQL = """
WITH p AS (SELECT regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path FROM pages),
s AS (SELECT string_split(path, '/') AS parts FROM p WHERE path LIKE '/%'),
x AS (SELECT array_to_string(parts[1:i], '/') AS prefix FROM s, range(2, len(parts) + 1) AS r(i))
SELECT prefix, COUNT(*)::BIGINT AS pages FROM x GROUP BY prefix
"""


def url_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages under every prefix of their URL path, with the prefixes from a SQL-bodied function."""
    sql_function(spark, "path_prefixes", "p STRING", "ARRAY<STRING>", PATH_PREFIXES_BODY)
    view = "pages_for_prefixes"
    read_table(spark, data_dir, "pages").createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT prefix, COUNT(*) AS pages
        FROM (SELECT explode(prefixes) AS prefix
              FROM (SELECT path_prefixes(path) AS prefixes
                    FROM (SELECT regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path
                          FROM {view})
                    WHERE path LIKE '/%'))
        GROUP BY prefix""")
