"""pulcro: profiling and cleaning of large, messy procurement tables on Spark.

The library turns raw public-procurement exports (text cells typed by hand,
mixed date formats, amounts with currency signs, placeholder values) into
typed, normalized tables, and profiles tables column by column.

Sub-packages:

- ``functions``: Column expressions for every per-cell rule (text
  normalization, dates, amounts, tax ids, postal codes, ...) and the
  LCS-based string scorers.
- ``sources``: readers for the raw tables, catalogs and reject lists, and the
  snapshot writer.
- ``operators``: DataFrame transforms built from those rules: reject-list
  and catalog matching, person-name cleaning, profiling aggregates,
  distributed ranking, connected components and similarity joins.
- ``plans``: whole jobs: per-format cleaning, audit, correction statements,
  curated upserts and the reports built on cleaned tables.
- ``streaming``: Structured Streaming versions of the cleaning, audit and
  value-count jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
