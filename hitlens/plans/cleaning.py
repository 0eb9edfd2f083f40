"""Jobs that turn recorded data into tables to analyse: clean hits, and hits recovered from rejected log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitlens.operators.quality import SPELLED_DIMENSIONS, spelling_variants
from hitlens.schema import HIT_COLUMNS, LOG_LINE_SCHEMA, PARSED_HIT_SCHEMA, STORED_HIT_SCHEMA
from hitlens.session import stored
from hitlens.sources.day_store import read_days, write_days
from hitlens.sources.hitlog import parsed_with_outcome, recovered_hits

# ---------------------------------------------------------------- clean hits


def standard_spellings(hits: DataFrame) -> DataFrame:
    """Hits with each spelling variant of a breakdown's value replaced by its most common spelling."""
    variants = stored(spelling_variants(hits).where("value <> standard_value"), "spelling_variants")
    for name in SPELLED_DIMENSIONS:
        spelled = variants.where(F.col("dimension") == name).select(F.col("value").alias(name), "standard_value")
        hits = hits.join(spelled, name, "left").withColumn(name, F.coalesce("standard_value", name)).drop("standard_value")
    return hits


def clean_hits(hits: DataFrame, sites: DataFrame, out_dir: str) -> DataFrame:
    """Write hits spelled alike, without retries, those of registered sites apart from the rest.

    Rows equal in all but received_at are one hit, received at the earliest of
    these times. Hits whose app_id is not exactly one of ``sites`` go to
    quarantine. Returns the clean hits; ``read_clean_hits`` reads both parts.
    The order of rows does not matter, and clean hits stay as they are.
    """
    single = standard_spellings(hits).groupBy(*HIT_COLUMNS).agg(F.min("received_at").alias("received_at"))
    known = sites.select("app_id", F.lit(True).alias("registered")).distinct()
    checked = single.join(known, "app_id", "left").fillna(False, ["registered"])
    checked.select(*STORED_HIT_SCHEMA.fieldNames(), "registered").write.partitionBy("registered").parquet(out_dir)
    return read_clean_hits(hits.sparkSession, out_dir)


def read_clean_hits(spark: SparkSession, out_dir: str, registered: bool = True) -> DataFrame:
    """Hits that ``clean_hits`` wrote: those of registered sites, or those in quarantine."""
    schema = StructType(list(STORED_HIT_SCHEMA.fields)).add("registered", "boolean")
    return spark.read.schema(schema).parquet(out_dir).where(F.col("registered") == registered).drop("registered")


CLEAN_HITS_SQL = """
with v as (unpivot (select os_type, browser_type, device_type, location, language from hits)
  on os_type, browser_type, device_type, location, language into name dimension value value),
n as (select dimension, value, lower(replace(trim(value), '-', '_')) as spelling, count(*) as hits from v group by all),
s as (select dimension, value, first_value(value) over (partition by dimension, spelling order by hits desc, value) as best from n)
select id, app_id, action_name, path, ref_type, url_ref, idvc, viewts, idts, idtscr, idvisit, res, java, fla, new_visitor, ct_code,
  l.best as location, g.best as language, b.best as browser_type, o.best as os_type, d.best as device_type, duration, path_duration,
  timezone('UTC', min(received_at)) as received_at
from hits h
left join s l on l.dimension = 'location' and l.value = h.location
left join s g on g.dimension = 'language' and g.value = h.language
left join s b on b.dimension = 'browser_type' and b.value = h.browser_type
left join s o on o.dimension = 'os_type' and o.value = h.os_type
left join s d on d.dimension = 'device_type' and d.value = h.device_type
where app_id in (select app_id from sites) group by all
"""

# ---------------------------------------------------------------- rejected lines

DAY_OF_FILE = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$"
HITS = StructType(list(PARSED_HIT_SCHEMA.fields)).add("day", "string")
QUARANTINE = StructType(list(LOG_LINE_SCHEMA.fields)).add("reason", "string").add("day", "string")


def store_log(lines: DataFrame, root: str) -> None:
    """Parse log lines into the store at ``root``, by the day in their file's name: ``hits`` and ``quarantine``.

    A day that comes again replaces what was stored of it.
    """
    day = F.nullif(F.regexp_extract("source_file", DAY_OF_FILE, 1), F.lit(""))
    parsed = stored(parsed_with_outcome(lines).withColumn("day", day), "parsed_log")
    tables = {
        "hits": parsed.where("outcome = 'accepted'").select(*HITS.fieldNames()),
        "quarantine": parsed.where("outcome = 'rejected'").select(*QUARANTINE.fieldNames()),
        "recovered": parsed.where("false").select(*HITS.fieldNames()),
    }
    write_days(tables, parsed.select("day").distinct(), root)


def recover_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Move what looser rules can read from the store's quarantine to its hits, and return these hits.

    Lines leave the quarantine in the same step in which their hits appear, so
    a run that fails changes nothing and a second run finds nothing more. Hits
    already stored are not written again: ``stored_log_hits`` reads both kinds.
    """
    rejected = read_days(spark, root, "quarantine", QUARANTINE)
    read_again = stored(recovered_hits(rejected), "recovered_lines")
    found = read_again.where("usable")
    days = found.select("day").distinct()
    on_days = F.broadcast(days)  # one row a day at most
    before = read_days(spark, root, "recovered", HITS)
    left = read_again.where("not usable").select(*QUARANTINE.fieldNames())
    hits = found.select(*HITS.fieldNames())

    def same_day(rows: DataFrame) -> DataFrame:
        return rows.join(on_days, rows["day"].eqNullSafe(on_days["day"]), "left_semi")

    if not days.isEmpty():
        write_days({"recovered": same_day(before).unionByName(hits), "quarantine": same_day(left)}, days, root)
    return hits.drop("day")


def stored_log_hits(spark: SparkSession, root: str) -> DataFrame:
    """All hits of a log store, the recovered ones included."""
    return read_days(spark, root, "hits", HITS).unionByName(read_days(spark, root, "recovered", HITS)).drop("day")
