"""Read and parse raw economic indicator feeds: one JSON array of dated values per series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_number
from tallyhouse.functions.series import full_series_window
from tallyhouse.functions.times import parse_day_first_date
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import literal_table

HTTP_OK = 200
CATALOGUE_FILE = "catalogue.csv"
IS_OBSERVATION = "status = 'ok' AND date IS NOT NULL"

# Publisher code and frequency of each series loaded into the warehouse.
WAREHOUSE_SERIES = {
    "usd_brl_rate": (1, "daily"),
    "selic_rate": (11, "irregular"),
    "selic_target": (432, "irregular"),
    "ipca_inflation": (433, "monthly"),
}

_FEED_COLUMNS = ("series_name", "series_code", "frequency")
_FEED_SCHEMA = "series_name string, series_code bigint, frequency string"
_ENVELOPE_SCHEMA = "elements array<struct<data: string, valor: string>>, complete boolean, broken string"


def read_feed_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read all feeds stored in a directory as `<series name>.json`.

    Codes and frequencies come from the directory's `catalogue.csv`, or `WAREHOUSE_SERIES` if it
    is missing. A catalogued series without a file is treated as failed. An uncatalogued series
    has no code and defaults to irregular, so it is forward-filled rather than interpolated.
    """
    if (catalogue := Location(spark, feed_dir) / CATALOGUE_FILE).exists():
        catalogue_df = read_csv(spark, catalogue.path, _FEED_SCHEMA)
    else:
        default_rows = [
            (name, *metadata) for name, metadata in WAREHOUSE_SERIES.items()
        ]
        catalogue_df = literal_table(spark, default_rows, _FEED_SCHEMA)
    raw_feeds = spark.read.text(
        feed_dir, wholetext=True, pathGlobFilter="*.json"
    ).select(
        F.regexp_replace("_metadata.file_name", r"\.json$", "").alias("series_name"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("value").alias("body"),
    )
    return catalogue_df.join(raw_feeds, "series_name", "full").fillna(
        {"frequency": "irregular"}
    )


def filter_warehouse_feeds(feeds: DataFrame) -> DataFrame:
    """Keep only the feeds in `WAREHOUSE_SERIES`. The predicate is pushed down to the scan."""
    return feeds.filter(F.col("series_name").isin(list(WAREHOUSE_SERIES)))


def _parse_envelope(body: Column) -> Column:
    """Wrap the body in a JSON object and parse it, so only one complete array is accepted.

    At the top level, Spark treats a single object as an array and ignores trailing text.
    """
    wrapped = F.concat(F.lit('{"elements":'), body, F.lit(',"complete":true}'))
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
    return F.from_json(wrapped, _ENVELOPE_SCHEMA, options)


def _explode_elements(feeds: DataFrame) -> DataFrame:
    """Explode feeds into `position`, `date` and `value` rows; an empty feed yields a null row.

    The `damning` column flags rows that invalidate the entire feed.
    """
    envelope = _parse_envelope(F.when(F.col("http_status") == HTTP_OK, F.col("body")))
    elements = F.expr(
        "IF(envelope.complete AND envelope.broken IS NULL, envelope.elements, NULL)"
    )
    is_malformed = "element IS NULL OR (element.data IS NOT NULL AND date IS NULL)"
    return (
        feeds.withColumn("envelope", envelope)
        .select(
            *_FEED_COLUMNS,
            elements.isNull().alias("unreadable"),
            elements.alias("array"),
        )
        .select(
            *_FEED_COLUMNS,
            "unreadable",
            F.posexplode_outer("array").alias("position", "element"),
        )
        .withColumn("date", parse_day_first_date("element.data"))
        .withColumn("value", parse_number("element.valor"))
        .withColumn(
            "damning", F.expr(f"IF(position IS NULL, unreadable, {is_malformed})")
        )
    )


def parse_feeds(feeds: DataFrame, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Return the `elements` count, last `value`, value range and `status` per series and `date`.

    An element is valid if it has a numeric value and a date in the period. Invalid elements are
    counted under a null date, so every feed has a row. The status is "failed" if the request
    failed, the body is not a complete array of objects, or any date is unparseable, which makes
    all of the feed's dates unreliable. It is "empty" if no element is valid, and "ok" otherwise.
    """
    is_valid = period.contains(F.col("date")) & F.col("value").isNotNull()
    daily_stats = (
        _explode_elements(feeds)
        .groupBy(*_FEED_COLUMNS, F.when(is_valid, F.col("date")).alias("date"))
        .agg(
            F.max_by("value", "position").alias("value"),
            F.count("position").alias("elements"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.bool_or("damning").alias("damning"),
        )
    )
    status = (
        F.when(F.max("damning").over(full_series_window()), "failed")
        .when(F.count("date").over(full_series_window()) == 0, "empty")
        .otherwise("ok")
    )
    return daily_stats.withColumn("status", status).drop("damning")


def unusable_feeds(parsed_feeds: DataFrame) -> DataFrame:
    """Return the `series_name` and `status` of each failed or empty series."""
    return (
        parsed_feeds.filter("status != 'ok'").select("series_name", "status").distinct()
    )


def extract_releases(feeds: DataFrame) -> DataFrame:
    """Return each series' point-in-time `value` per release `date`, with its `observed_on` date.

    Feeds are in publication order, so an element cannot have been known before any earlier
    element's date. A revision takes effect only from the latest of those dates, and is ignored
    if a more recent observation has already been published.
    """
    running_window = Window.partitionBy("series_name").orderBy("position")
    date_col = F.col("date")
    elements = _explode_elements(feeds).withColumns(
        {
            "known_on": F.max(date_col).over(running_window),
            "newest": F.max(F.when(F.col("value").isNotNull(), date_col)).over(
                running_window
            ),
            "failed": F.max("damning").over(full_series_window()),
        }
    )
    return (
        elements.filter("NOT failed AND value IS NOT NULL AND date = newest")
        .groupBy("series_name", "known_on")
        .agg(
            F.max_by("value", "position").alias("value"),
            F.max(date_col).alias("observed_on"),
        )
        .withColumnRenamed("known_on", "date")
    )


def extract_observations(parsed_feeds: DataFrame) -> DataFrame:
    """Return one observation per series and date, using the latest revision."""
    observations = parsed_feeds.filter(IS_OBSERVATION)
    return observations.select(
        "series_name", "date", "series_code", "frequency", "value"
    )
