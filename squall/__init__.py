"""squall: hourly airport weather and flight-disruption analytics on Spark.

The library turns raw station catalogues, weather report lines and on-time
flight records into hourly keyed time series, condenses delays,
cancellations and diversions into one principal-component disruption index,
trains a gradient-boosted model of that index from weather, and scores
history and what-if scenarios in bulk.

Layout:
    sources    table loaders and file readers (Parquet, CSV sets, ZIP archives)
    functions  Column builders: report decoding, time parsing, codes, scores
    operators  generic DataFrame operators over keyed time series
    plans      the domain pipelines built from the above
    streaming  continuously maintained hourly tables
    jobs       one function per job, taking (spark, data_dir)
"""

__version__ = "0.4.0"
