"""Bronze ingest of raw match, event and lineup records, and the audits run
on the way in (profiles, frequency tables, coverage, quarantine).

The raw rows are one per element of a landing-zone JSON array with the file
path in ``source_file``.  Ids that live in the path are parsed without ever
failing: a file name that is not all digits gives a NULL id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.columns import competition_id_from_path, element, file_stem_id
from touchline.operators.ranking import top_k
from touchline.operators.stats import table_profile, value_counts
from touchline.plans.base import DRIBBLE, PASS, PRESSURE, SHOT, clean_events, flat_events, latest_matches

_NON_RECORD = {"source_file", "corrupt_record"}


# --------------------------------------------------------------------------- bronze tables

def ingest_matches(raw_matches: DataFrame) -> DataFrame:
    """Every raw match record, unchanged, plus ``competition_id`` and
    ``season_id`` from the path ``matches/{competition_id}/{season_id}.json``.
    Repeated and superseded records are kept; de-duplication is downstream."""
    return raw_matches.select(
        "*", competition_id_from_path("source_file").alias("competition_id"),
        file_stem_id("source_file", "int").alias("season_id"))


def ingest_events(raw_events: DataFrame) -> DataFrame:
    """Flatten raw events to the bronze event columns.

    Corrupt rows are left out (see :func:`corrupt_files`); repeats are kept.
    ``raw_json`` serialises the whole raw record, fields unknown to this
    library included.
    """
    record = [c for c in raw_events.columns if c not in _NON_RECORD]
    ev = raw_events.where(F.col("corrupt_record").isNull()) if "corrupt_record" in raw_events.columns \
        else raw_events
    as_int = lambda c: F.col(c).try_cast("int")
    return ev.select(
        file_stem_id("source_file").alias("match_id"),
        F.col("id").alias("event_id"),
        as_int("index").alias("index"), as_int("period").alias("period"),
        as_int("minute").alias("minute"), as_int("second").alias("second"),
        F.col("timestamp"),
        as_int("type.id").alias("event_type_id"), F.col("type.name").alias("event_type_name"),
        as_int("team.id").alias("team_id"), F.col("team.name").alias("team_name"),
        as_int("player.id").alias("player_id"), F.col("player.name").alias("player_name"),
        element("location", 0).alias("location_x"), element("location", 1).alias("location_y"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in record])).alias("raw_json"),
        F.current_timestamp().alias("ingestion_ts"))


def corrupt_files(raw_events: DataFrame) -> DataFrame:
    """Rows of files that did not parse: their path and text, for quarantine."""
    return raw_events.where(F.col("corrupt_record").isNotNull()).select("source_file", "corrupt_record")


def ingest_lineups(raw_lineups: DataFrame) -> DataFrame:
    """One bronze row per listed player; cards and positions kept as JSON text
    (``[]`` when empty, NULL when missing).  A team with a NULL or empty
    lineup contributes no rows."""
    rows = raw_lineups.select(file_stem_id("source_file").alias("match_id"), "team_id", "team_name",
                              F.explode("lineup").alias("p"))
    return rows.select(
        "match_id", F.col("team_id").try_cast("int").alias("team_id"), "team_name",
        F.col("p.player_id").try_cast("int").alias("player_id"), F.col("p.player_name").alias("player_name"),
        F.col("p.player_nickname").alias("player_nickname"),
        F.col("p.jersey_number").try_cast("int").alias("jersey_number"),
        F.col("p.country.id").try_cast("int").alias("country_id"), F.col("p.country.name").alias("country_name"),
        F.to_json("p.cards").alias("cards_json"), F.to_json("p.positions").alias("positions_json"),
        F.to_json("p").alias("raw_json"), F.current_timestamp().alias("ingestion_ts"))


def players_with_cards(bronze_lineups: DataFrame) -> DataFrame:
    """Lineup rows of players with at least one card, with the card count."""
    rows = bronze_lineups.where(F.col("cards_json").isNotNull() & (F.col("cards_json") != "[]"))
    return rows.select("match_id", "team_id", "player_id", "player_name", "cards_json",
                       F.json_array_length("cards_json").cast("int").alias("card_count"))


def table_schema_rows(spark: SparkSession, tables: dict[str, T.StructType]) -> DataFrame:
    """One row per table and top-level column: position, name and type.

    Built from the schemas alone (metadata, a handful of rows per table).
    """
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, schema in tables.items() for i, f in enumerate(schema.fields)]
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------- audits

def events_table_profile(bronze_events: DataFrame) -> DataFrame:
    """Row count, NULL counts of every column, exact distinct counts of the
    keys, ranges of clock and position, and shot and pass counts, as
    ``(column_name, stat, value)`` rows from a single aggregation pass."""
    return table_profile(
        bronze_events, ["match_id", "event_id", "player_id", "team_id", "event_type_name"],
        ["minute", "period", "location_x", "location_y"],
        {"shots": ("event_type_name", F.col("event_type_name") == SHOT),
         "passes": ("event_type_name", F.col("event_type_name") == PASS)})


def event_type_counts(bronze_events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent event types (NULL is its own group, last on ties)."""
    top = value_counts(bronze_events, ["event_type_name"], k)
    return top.select(F.col("rank").cast("int"), "event_type_name", "count")


def lineup_nationality_counts(bronze_lineups: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent player nationalities in the lineup rows."""
    top = value_counts(bronze_lineups, ["country_name"], k)
    return top.select(F.col("rank").cast("int"), "country_name", "count")


def team_coverage(bronze_lineups: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` team names with most distinct matches in the lineup rows."""
    per = bronze_lineups.groupBy("team_name").agg(F.count_distinct("match_id").cast("bigint").alias("matches"))
    top = top_k(per, [F.col("matches").desc(), F.col("team_name").asc_nulls_last()], k)
    return top.select(F.col("rank").cast("int"), "team_name", "matches")


def competition_country_counts(raw_matches: DataFrame, k: int = 20) -> DataFrame:
    """Distinct matches per competition and country, most first."""
    m = latest_matches(raw_matches)
    per = m.groupBy(F.col("competition.competition_name").alias("competition_name"),
                    F.col("competition.country_name").alias("country_name")).agg(
        F.count_distinct("match_id").cast("bigint").alias("matches"))
    top = top_k(per, [F.col("matches").desc(), F.col("competition_name").asc_nulls_last(),
                      F.col("country_name").asc_nulls_last()], k)
    return top.select(F.col("rank").cast("int"), "competition_name", "country_name", "matches")


def match_coverage_check(raw_matches: DataFrame, raw_events: DataFrame, raw_lineups: DataFrame) -> DataFrame:
    """Match ids missing from at least one of the match, event and lineup
    sources.  One union and one aggregate; no outer joins."""
    src = (raw_matches.select("match_id", F.lit(1).alias("m"), F.lit(0).alias("e"), F.lit(0).alias("l"))
           .unionByName(raw_events.select(file_stem_id("source_file").alias("match_id"),
                                          F.lit(0).alias("m"), F.lit(1).alias("e"), F.lit(0).alias("l")))
           .unionByName(raw_lineups.select(file_stem_id("source_file").alias("match_id"),
                                           F.lit(0).alias("m"), F.lit(0).alias("e"), F.lit(1).alias("l"))))
    per = src.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(
        (F.max("m") == 1).alias("in_matches"), (F.max("e") == 1).alias("in_events"),
        (F.max("l") == 1).alias("in_lineups"))
    return per.where(~(F.col("in_matches") & F.col("in_events") & F.col("in_lineups")))


def raw_zone_inventory(zone_files: DataFrame) -> DataFrame:
    """File counts, JSON file counts, bytes and newest change per folder
    (the path before its last ``/``)."""
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return zone_files.groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if(F.col("path").endswith(".json")).cast("bigint").alias("json_files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.max("modification_time").alias("newest"))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The ``zone_files`` listing of a real landing zone: path, size and change
    time of every file below ``root`` (file contents are not read)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select("path", "length", F.col("modificationTime").alias("modification_time")))
    return files


# Validation rules of raw events, in the order they are reported.
RULES = ["bad_path", "corrupt", "duplicate", "no_player", "xg_range"]
PLAYER_EVENTS = [SHOT, PASS, PRESSURE, DRIBBLE]


def quarantine_bad_events(raw_events: DataFrame) -> DataFrame:
    """Raw event rows failing any rule, with the sorted names of the rules.

    ``duplicate`` marks all copies but one of a ``(match_id, id)``.  Rows
    equal in ``(source_file, id)`` are identical copies, so rows are first
    counted per ``(source_file, id)``; the copies are re-created with a
    two-level explode (chunks, then rows) after a repartition, so a key with
    very many copies is spread over many tasks instead of one.
    """
    ev = raw_events.select(
        "source_file", "id", file_stem_id("source_file").alias("match_id"),
        F.col("corrupt_record").isNotNull().alias("corrupt"),
        F.col("type.name").alias("type_name"), F.col("player.id").alias("player_id"),
        F.col("shot.statsbomb_xg").alias("xg"))
    per_file = ev.groupBy("source_file", "id").agg(
        F.count(F.lit(1)).alias("n"), F.first("match_id").alias("match_id"),
        F.max("corrupt").alias("corrupt"), F.first("type_name").alias("type_name"),
        F.max(F.col("player_id").isNull().cast("int")).alias("no_pid"),
        F.first("xg", ignorenulls=True).alias("xg"))
    # The survivor of each (match_id, id) is its copy in the smallest file name.
    first_file = F.min("source_file").over(Window.partitionBy("match_id", "id"))
    per_file = per_file.withColumn("keeper", F.col("source_file") == first_file)
    bad_path = F.col("match_id").isNull()
    no_player = F.col("type_name").isin(*PLAYER_EVENTS) & (F.col("no_pid") == 1)
    xg_range = F.coalesce((F.col("type_name") == SHOT) & ((F.col("xg") < 0) | (F.col("xg") > 1)), F.lit(False))
    base = F.array_compact(F.array(
        F.when(bad_path, F.lit("bad_path")), F.when(F.col("corrupt"), F.lit("corrupt")),
        F.when(no_player, F.lit("no_player")), F.when(xg_range, F.lit("xg_range"))))
    flagged = per_file.select("source_file", "id", "n", "keeper", base.alias("base"))
    # Copies needing a row: all n when a base rule fails, otherwise the n - 1 duplicates.
    fail_all = F.size("base") > 0
    dup_count = F.when(F.col("keeper"), F.col("n") - 1).otherwise(F.col("n"))
    with_dup = F.array_sort(F.array_union(F.col("base"), F.array(F.lit("duplicate"))))
    groups = flagged.select(
        "source_file", "id",
        F.inline(F.array(
            F.struct(F.when(fail_all & F.col("keeper"), F.lit(1)).otherwise(F.lit(0)).alias("copies"),
                     F.array_sort("base").alias("failed")),
            F.struct(dup_count.alias("copies"), with_dup.alias("failed")))))
    return replicate(groups.where(F.col("copies") > 0), "copies").select("source_file", "id", "failed")


def replicate(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Each row repeated ``count_col`` times, without building a huge array in
    one task: rows are first split into chunks of at most ``chunk`` copies,
    the chunks are spread over partitions, then expanded."""
    chunks = df.select("*", F.explode(F.sequence(
        F.lit(0), F.floor((F.col(count_col) - 1) / chunk).cast("long"))).alias("_chunk"))
    chunks = chunks.withColumn("_size", F.least(F.lit(chunk).cast("long"),
                                                F.col(count_col) - F.col("_chunk") * chunk))
    spread = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns if c != count_col][:2])
    out = spread.select("*", F.explode(F.sequence(F.lit(1), F.col("_size").cast("long"))).alias("_i"))
    return out.drop("_chunk", "_size", "_i", count_col)


def passing_events(raw_events: DataFrame, quarantined: DataFrame) -> DataFrame:
    """The raw events that are not quarantined.  Of an event stored several times
    only the surplus copies are quarantined, so one copy passes."""
    key = ["source_file", "id"]
    bad = quarantined.groupBy(*key).agg(F.count(F.lit(1)).alias("bad"))
    gone = raw_events.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).alias("a").join(
        bad.alias("b"), F.expr("a.source_file <=> b.source_file AND a.id <=> b.id")).where("bad >= n").select("a.*")
    return raw_events.dropDuplicates(key).alias("e").join(
        gone.alias("g"), F.expr("e.source_file <=> g.source_file AND e.id <=> g.id"), "left_anti")


def quarantine_pass_rates(raw_events: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Share of raw rows passing each rule and all rules."""
    total = raw_events.agg(F.count(F.lit(1)).alias("total"))
    per = quarantined.select(F.explode("failed").alias("rule")).groupBy("rule").agg(
        F.count(F.lit(1)).alias("failed"))
    allr = quarantined.agg(F.count(F.lit(1)).alias("failed")).select(F.lit("all").alias("rule"), "failed")
    rules = raw_events.sparkSession.createDataFrame([(r,) for r in RULES], "rule string")
    per = rules.join(per, "rule", "left").withColumn("failed", F.coalesce("failed", F.lit(0)))
    return (per.unionByName(allr).withColumn("total", total.scalar())
            .withColumn("pass_rate", 1.0 - F.try_divide(F.col("failed"), F.col("total"))))


def shot_xg_quantiles_approx(raw_events: DataFrame, raw_matches: DataFrame,
                             qs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate xG quantiles of shots per competition (rank error at most
    ``n / accuracy``); the sketches merge map-side, so a competition holding a
    large share of the shots is no hot spot."""
    shots = clean_events(raw_events, [SHOT]).where(F.col("shot_xg").isNotNull())
    comp = latest_matches(raw_matches).select("match_id", F.col("competition.competition_name")
                                              .alias("competition_name"))
    per = shots.join(comp, "match_id", "inner").groupBy("competition_name").agg(
        F.percentile_approx("shot_xg", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return per.select("competition_name", F.inline(pairs)).select(
        "competition_name", F.col("q").cast("double"), F.col("value").cast("double"))


def distinct_players_approx(raw_events: DataFrame, raw_matches: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct players per competition and season (HyperLogLog++
    with relative standard deviation ``rsd``)."""
    ev = flat_events(raw_events).where(F.col("player_id").isNotNull()).select("match_id", "player_id")
    m = latest_matches(raw_matches).select(
        "match_id", F.col("competition.competition_name").alias("competition_name"),
        file_stem_id("source_file", "int").alias("season_id"))
    return ev.join(m, "match_id", "inner").groupBy("competition_name", "season_id").agg(
        F.approx_count_distinct("player_id", rsd).cast("bigint").alias("players"))
