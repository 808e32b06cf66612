"""Run the whole pipeline in order, skipping steps whose inputs have not changed.

Steps: station selection, the fetch manifest, hourly weather, carrier
flights, the disruption index, and model training. A step is recorded when it
has finished, with a signature of the input files it read and the library
version. It is skipped only while that record still holds and its output is
there, so a stopped run resumes where it left off and a new month of flights
reruns what depends on flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall import __version__
from squall.jobs import flights, model, stations, weather
from squall.jobs.training import TRAINING_INPUTS
from squall.sources.tables import table_path
from squall.workspace import Workspace, files_signature

# Name, job and input tables of each step.
STEPS = (
    ("station_catalog", stations.station_catalog, ("station_history", "airport_targets")),
    ("weather_manifest", stations.weather_manifest, ("station_history", "airport_targets", "archive_listing", "weather_files")),
    ("hourly_weather", weather.hourly_weather, ("weather_files", "weather_reports")),
    ("carrier_flights", flights.carrier_flights, ("flights", "airport_targets")),
    ("disruption_index", flights.disruption_index, ("flights", "airport_targets")),
    ("train_disruption_model", model.train_disruption_model, TRAINING_INPUTS),
)


def run_all_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per step: its order, name, whether it ran or was skipped, and its output."""
    ws = Workspace(spark, data_dir)
    report = []
    for i, (name, job, tables) in enumerate(STEPS, start=1):
        inputs = files_signature(spark, [table_path(data_dir, t) for t in tables])
        output = (name,)
        if job is model.train_disruption_model:
            output = (model.model_version(spark, data_dir)[0], "spec")
        if ws.read_text("steps", name) == f"{__version__}|{inputs}" and ws.done(*output):
            status = "skipped"
        else:
            job(spark, data_dir)
            ws.write_text(f"{__version__}|{inputs}", "steps", name)
            status = "ran"
        report.append((i, name, status, ws.path(*output)))
    return spark.createDataFrame(report, "step int, name string, status string, output string")
