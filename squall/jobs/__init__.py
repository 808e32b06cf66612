"""Jobs: each is a function ``job(spark, data_dir) -> DataFrame`` over one input folder.

Modules:
    stations      station catalogue, station-year files, fetch manifest and coverage
    weather       file audit, report decoding, hourly tables, fills, features, audits
    flights       carrier filter, departures, hourly outcomes, the disruption index
    training      weather-outcome join, training table, splits, stage-level reports
    model         boosted-tree training, evaluation, importance, scoring, scenarios
    reports       dashboard tables over scored history and the CSV export
    streams       hourly tables maintained by Structured Streaming
    incremental   hourly weather kept up to date as files arrive or are re-fetched
    runner        the whole pipeline in order, resumable
    reference_sql DuckDB SQL stating what many of these jobs return (used by tests)

Outputs, fitted state and the model are stored under the session's
``spark.checkpoint.dir``; see ``squall.workspace``.
"""
