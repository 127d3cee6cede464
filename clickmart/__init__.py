"""Clickstream data marts on Spark.

``clickmart`` turns a nested web and app event export (one row per tracked
event, with attribute bags of key/value records) into user, session, page,
event and sign-up funnel marts, plus reports, maintenance jobs and streaming
jobs over a live delivery feed.  Everything is written with the DataFrame API
and built-in Spark functions, so Catalyst plans it and it scales out.

Layout:

* ``functions``  -- ``Column`` builders: attribute lookups, keys, URL and
  title parsing, KPI rule conditions.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks: filters,
  projections, ordered sequences, aggregates, data quality, graphs, models.
* ``plans``      -- the marts, reports and batch jobs composed from operators.
* ``sources``    -- reading the export and its config tables, writing marts.
* ``streaming``  -- Structured Streaming jobs over the live feed.
"""

__version__ = "0.1.0"
