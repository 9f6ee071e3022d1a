"""Song reports over two pipe-delimited files: audio analysis and metadata.

The raw files are parsed once with declared field positions, reduced to one
chosen line per song id on each side (the greatest line in binary order,
found with a partial max aggregate so a repeated id collapses map-side), and
joined on song id. Both sides are already hash-partitioned by song id after
the reduction, so the join adds no further shuffle. The typed join is staged
once as Parquet and every report reads the stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import (
    array_mean,
    energy_dance_score,
    fade_time,
    finite_double,
    parse_number_list,
    split_words,
)
from quarry.operators.ranking import values_at_ranks
from quarry.session import cut_lineage, scratch_path
from quarry.sources.tables import read_table
from quarry.sources.text import scan_keyed_text, sink_keyed_text

ANALYSIS_WIDTH = 32
METADATA_WIDTH = 14
ANALYSIS_ID_POS = 0
METADATA_ID_POS = 7

# Analysis field positions of the typed columns.
ANALYSIS_DOUBLES = {
    "hotness": 1,
    "danceability": 3,
    "duration": 4,
    "fade_in": 5,
    "energy": 6,
    "loudness": 9,
    "fade_out_start": 12,
    "tempo": 13,
}
ANALYSIS_TEXT = {"song_key": 7, "song_mode": 10, "time_signature": 14}
SEGMENT_LISTS = {
    "seg_start": 17,
    "seg_pitch": 19,
    "seg_timbre": 20,
    "seg_max_loudness": 21,
    "seg_max_loudness_time": 22,
    "seg_start_loudness": 23,
}
# Metadata field positions.
METADATA_TEXT = {"artist_name": 6, "title": 8, "terms": 10}
METADATA_YEAR = 13

SONG_COLUMNS = (
    ["song_id"]
    + list(ANALYSIS_DOUBLES)
    + list(ANALYSIS_TEXT)
    + list(SEGMENT_LISTS)
    + list(METADATA_TEXT)
    + ["year"]
)

# Report name of each segment list and the column it averages.
SEGMENT_FEATURES = {
    "start_time": "seg_start",
    "pitch": "seg_pitch",
    "timbre": "seg_timbre",
    "max_loudness": "seg_max_loudness",
    "max_loudness_time": "seg_max_loudness_time",
    "start_loudness": "seg_start_loudness",
}


# ------------------------------------------------------------------ parsing


def split_fields(line) -> tuple:
    """(fields array, field count) of a '|'-separated line.

    Trailing empty pieces are dropped before counting, so an empty line or a
    line of only separators has 0 fields.
    """
    stripped = F.regexp_replace(line, r"\|+$", "")
    fields = F.split(stripped, r"\|")
    n = F.when(stripped == "", F.lit(0)).otherwise(F.size(fields))
    return fields, n


def scan_song_lines(lines: DataFrame, id_pos: int) -> DataFrame:
    """Raw lines with ``fields``, ``n_fields`` and the id field (NULL when absent)."""
    fields, n = split_fields(F.col("line"))
    return lines.select(
        "line",
        fields.alias("fields"),
        n.alias("n_fields"),
        F.when(n > id_pos, F.get(fields, id_pos)).alias("song_id"),
    )


def chosen_lines(scanned: DataFrame, width: int) -> DataFrame:
    """One line per song id among lines of exactly ``width`` fields: the greatest."""
    return (
        scanned.filter(F.col("n_fields") == width)
        .groupBy("song_id")
        .agg(F.max("line").alias("line"))
    )


def typed_songs(analysis: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join chosen analysis and metadata lines and parse the typed columns."""
    a = chosen_lines(scan_song_lines(analysis, ANALYSIS_ID_POS), ANALYSIS_WIDTH)
    m = chosen_lines(scan_song_lines(metadata, METADATA_ID_POS), METADATA_WIDTH)
    joined = a.select("song_id", F.col("line").alias("a_line")).join(
        m.select("song_id", F.col("line").alias("m_line")), "song_id"
    )
    af, _ = split_fields(F.col("a_line"))
    mf, _ = split_fields(F.col("m_line"))
    cols = [F.col("song_id")]
    cols += [finite_double(F.get(af, p)).alias(n) for n, p in ANALYSIS_DOUBLES.items()]
    cols += [F.get(af, p).alias(n) for n, p in ANALYSIS_TEXT.items()]
    cols += [F.get(af, p).alias(n) for n, p in SEGMENT_LISTS.items()]
    cols += [F.get(mf, p).alias(n) for n, p in METADATA_TEXT.items()]
    cols += [F.get(mf, METADATA_YEAR).try_cast("int").alias("year")]
    return joined.select(*cols)


def load_song_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw analysis and metadata lines of ``data_dir``."""
    return (
        read_table(spark, data_dir, "song_analysis").select("line"),
        read_table(spark, data_dir, "song_metadata").select("line"),
    )


def joined_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed song join as a lazy plan (not staged)."""
    return typed_songs(*load_song_lines(spark, data_dir))


def stage_songs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the typed song join once as Parquet and return a reader of it."""
    path = path or scratch_path(spark, "songs-stage")
    joined_songs(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Copies of one quarantined line emitted per generated row batch.
COPY_CHUNK = 10_000


def _expand_copies(df: DataFrame) -> DataFrame:
    """One row per copy of each (line, copies) row.

    Copies are generated in chunks of at most COPY_CHUNK; chunks are spread
    over tasks before the rows are generated, so a line repeated a great
    many times is written by many tasks, and no array longer than a chunk is
    built.
    """
    chunks = df.withColumn(
        "_c",
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.ceil(F.col("copies") / COPY_CHUNK).cast("long") - 1)
        ),
    ).repartition("song_id", "_c")
    size = F.least(F.lit(COPY_CHUNK).cast("long"), F.col("copies") - F.col("_c") * COPY_CHUNK)
    return chunks.withColumn("_k", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(
        "_c", "_k", "copies"
    )


def song_line_quarantine(analysis: DataFrame, metadata: DataFrame) -> DataFrame:
    """Every raw line that supplies no joined song, with the reason.

    'width' when the field count is wrong; else 'unmatched' when the other
    file has no usable line for the id; else 'superseded' when a greater
    line, or an identical copy that is kept, exists for the id on its side.
    Identical lines are first collapsed to a count with a partial aggregate,
    reasons are decided per distinct line (one copy of each chosen line is
    kept), and the quarantined copies are generated again from the counts.
    """
    counted, winners = {}, {}
    for source, lines, id_pos, width in (
        ("analysis", analysis, ANALYSIS_ID_POS, ANALYSIS_WIDTH),
        ("metadata", metadata, METADATA_ID_POS, METADATA_WIDTH),
    ):
        copies = (
            scan_song_lines(lines, id_pos)
            .groupBy("line", "n_fields", "song_id")
            .agg(F.count(F.lit(1)).alias("copies"))
        )
        counted[source] = (copies, width)
        winners[source] = (
            copies.filter(F.col("n_fields") == width).groupBy("song_id").agg(F.max("line").alias("win"))
        )

    def tagged(df, source, reason, copies):
        return df.select(
            F.lit(source).alias("source"), F.lit(reason).alias("reason"),
            "n_fields", "song_id", "line", copies.alias("copies"),
        )

    parts = []
    for source, other in (("analysis", "metadata"), ("metadata", "analysis")):
        copies, width = counted[source]
        other_ids = winners[other].select("song_id")
        kept = copies.filter(F.col("n_fields") == width)
        parts.append(tagged(copies.filter(F.col("n_fields") != width), source, "width", F.col("copies")))
        parts.append(tagged(kept.join(other_ids, "song_id", "left_anti"), source, "unmatched", F.col("copies")))
        matched = kept.join(other_ids, "song_id", "left_semi").join(winners[source], "song_id")
        spare = F.when(F.col("line") == F.col("win"), F.col("copies") - 1).otherwise(F.col("copies"))
        parts.append(tagged(matched, source, "superseded", spare).filter(F.col("copies") > 0))
    result = parts[0]
    for df in parts[1:]:
        result = result.unionByName(df)
    return _expand_copies(result).select("source", "reason", "n_fields", "song_id", "line")


# ------------------------------------------------------------------ reports


def top_artist_by_songs(songs: DataFrame, k: int = 1) -> DataFrame:
    """The k artist names with the most joined songs; ties by name."""
    return (
        songs.groupBy("artist_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "artist_name")
        .limit(k)
    )


def loudest_artists(songs: DataFrame, k: int = 5) -> DataFrame:
    """The k artists with the highest mean loudness; ties by name."""
    return (
        songs.filter(F.col("loudness").isNotNull())
        .groupBy("artist_name")
        .agg(F.avg("loudness").alias("avg_loudness"))
        .orderBy(F.desc("avg_loudness"), "artist_name")
        .limit(k)
    )


def hottest_song(songs: DataFrame, k: int = 1, lo: float = 0.001, hi: float = 1.0) -> DataFrame:
    """The k songs with the greatest hotness in [lo, hi]; ties by title."""
    return (
        songs.filter(F.col("hotness").between(lo, hi))
        .orderBy(F.desc("hotness"), "title", "song_id")
        .limit(k)
        .select("title", "hotness")
    )


def top_fade_artist(songs: DataFrame, k: int = 1) -> DataFrame:
    """The artist with the greatest positive total fade time; ties by name."""
    fade = fade_time("fade_in", "duration", "fade_out_start")
    return (
        songs.select("artist_name", fade.alias("fade"))
        .filter(F.col("fade").isNotNull())
        .groupBy("artist_name")
        .agg(F.sum("fade").alias("total_fade"))
        .filter(F.col("total_fade") > 0)
        .orderBy(F.desc("total_fade"), "artist_name")
        .limit(k)
    )


def distinct_mean_durations(songs: DataFrame) -> DataFrame:
    """One row per distinct per-title mean duration, keeping its greatest title."""
    per_title = (
        songs.filter(F.col("duration").isNotNull())
        .groupBy("title")
        .agg(F.avg("duration").alias("duration"))
    )
    return per_title.groupBy("duration").agg(F.max("title").alias("title"))


def duration_extremes(songs: DataFrame) -> DataFrame:
    """Shortest, longest and upper-median distinct per-title mean durations.

    The distinct durations are checkpointed so the values found by the rank
    search and the rows they select come from one materialisation. The rank
    search reads range counts, never a global sort.
    """
    spark = songs.sparkSession
    durations = cut_lineage(distinct_mean_durations(songs))
    n, vals = values_at_ranks(durations, "duration", lambda n: [0, n - 1, n // 2])
    if n == 0:
        return spark.createDataFrame([], "kind string, title string, duration double")
    picks = [("shortest", vals[0]), ("longest", vals[n - 1]), ("median", vals[n // 2])]
    result = None
    for kind, value in picks:
        row = durations.filter(F.col("duration") == F.lit(value)).select(
            F.lit(kind).alias("kind"), "title", "duration"
        )
        result = row if result is None else result.unionByName(row)
    return result


def duration_extremes_approx(songs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As duration_extremes, with the median from a mergeable quantile sketch.

    The sketch's rank error is at most n / accuracy, well inside 1% of n.
    """
    durations = cut_lineage(distinct_mean_durations(songs))
    n = durations.count()
    # The sketch returns rank ceil(p * n) - 1; this p aims at rank floor(n / 2).
    p = min(1.0, 0.5 + 0.5 / max(n, 1))
    marks = durations.agg(
        F.min("duration").alias("shortest"),
        F.max("duration").alias("longest"),
        F.percentile_approx("duration", p, accuracy).alias("median"),
    )
    picks = marks.select(
        F.explode(
            F.array(
                F.struct(F.lit("shortest").alias("kind"), F.col("shortest").alias("d")),
                F.struct(F.lit("longest").alias("kind"), F.col("longest").alias("d")),
                F.struct(F.lit("median").alias("kind"), F.col("median").alias("d")),
            )
        ).alias("p")
    ).select("p.kind", "p.d")
    # Three marks against the distinct durations: a bounded broadcast.
    return durations.join(F.broadcast(picks), durations.duration == picks.d).select(
        "kind", "title", "duration"
    )


def top_energetic_songs(songs: DataFrame, k: int = 10) -> DataFrame:
    """The k songs with the greatest energy-and-danceability score."""
    score = energy_dance_score("energy", "danceability")
    return (
        songs.select("song_id", "title", score.alias("score"))
        .filter(F.col("score").isNotNull())
        .orderBy(F.desc("score"), "title", "song_id")
        .limit(k)
    )


def segment_feature_means(songs: DataFrame) -> DataFrame:
    """Mean over songs of each song's mean segment measure, for six measures."""
    per_song = songs.select(
        *[array_mean(parse_number_list(c)).alias(name) for name, c in SEGMENT_FEATURES.items()]
    )
    means = per_song.agg(*[F.avg(name).alias(name) for name in SEGMENT_FEATURES])
    return means.unpivot([], list(SEGMENT_FEATURES), "feature", "avg_value")


def artist_term_extremes(songs: DataFrame) -> DataFrame:
    """Artists with the most ('unique', if above 1) and fewest ('generic') distinct terms.

    Distinct (artist, term) pairs are formed first with a partial aggregate,
    so an artist with many songs never holds all its terms in one task.
    """
    pairs = (
        songs.select("artist_name", F.explode(split_words("terms")).alias("term"))
        .dropDuplicates(["artist_name", "term"])
    )
    counts = pairs.groupBy("artist_name").agg(F.count(F.lit(1)).cast("int").alias("n_terms"))
    # Both extremes in one aggregate: order artists by (-n_terms, name);
    # the first is the 'unique' winner, the last the 'generic' one.
    order = F.struct((-F.col("n_terms")).alias("neg_n"), F.col("artist_name").alias("name"))
    ext = counts.agg(
        F.min_by("artist_name", order).alias("u_name"),
        F.max("n_terms").alias("u_n"),
        F.max_by("artist_name", order).alias("g_name"),
        F.min("n_terms").alias("g_n"),
    )
    rows = ext.select(
        F.explode(
            F.array(
                F.struct(F.lit("unique").alias("kind"), F.col("u_name").alias("artist_name"),
                         F.col("u_n").alias("n_terms"), (F.col("u_n") > 1).alias("ok")),
                F.struct(F.lit("generic").alias("kind"), F.col("g_name").alias("artist_name"),
                         F.col("g_n").alias("n_terms"), F.col("g_n").isNotNull().alias("ok")),
            )
        ).alias("r")
    )
    return rows.filter(F.coalesce(F.col("r.ok"), F.lit(False))).select(
        "r.kind", "r.artist_name", "r.n_terms"
    )


def song_profile(songs: DataFrame, title, new_name: str) -> DataFrame:
    """Profile of every song titled ``title`` under ``new_name``, at full energy.

    ``title`` is a string or a one-row DataFrame with a ``title`` column.
    """
    if isinstance(title, str):
        matched = songs.filter(F.col("title") == title)
    else:
        matched = songs.join(F.broadcast(title.select("title").limit(1)), "title")
    return matched.select(
        "song_id",
        F.lit(new_name).alias("name"),
        "tempo", "time_signature", "duration", "song_key", "loudness", "song_mode",
        "fade_in", "fade_out_start", "terms",
        F.lit(1.0).alias("energy"),
        F.lit(1.0).alias("danceability"),
    )


def most_common_title(songs: DataFrame) -> DataFrame:
    """One row: the title shared by the most songs (smallest on a tie)."""
    return (
        songs.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "title").limit(1).select("title")
    )


def yearly_trends(songs: DataFrame) -> DataFrame:
    """Mean tempo and loudness per release year, known years only."""
    return (
        songs.filter(F.col("year") > 0)
        .groupBy("year")
        .agg(F.avg("tempo").alias("avg_tempo"), F.avg("loudness").alias("avg_loudness"))
        .orderBy("year")
    )


# ---------------------------------------------------------- (spark, dir) jobs


def song_join_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_songs(spark, data_dir)


def song_line_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines, written once to a table and read back."""
    path = scratch_path(spark, "song-quarantine")
    song_line_quarantine(*load_song_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def top_artist_by_songs_job(spark, data_dir):
    return top_artist_by_songs(joined_songs(spark, data_dir))


def loudest_artists_job(spark, data_dir):
    return loudest_artists(joined_songs(spark, data_dir))


def hottest_song_job(spark, data_dir):
    return hottest_song(joined_songs(spark, data_dir))


def top_fade_artist_job(spark, data_dir):
    return top_fade_artist(joined_songs(spark, data_dir))


def duration_extremes_job(spark, data_dir):
    return duration_extremes(joined_songs(spark, data_dir))


def duration_extremes_approx_job(spark, data_dir):
    return duration_extremes_approx(joined_songs(spark, data_dir))


def top_energetic_songs_job(spark, data_dir):
    return top_energetic_songs(joined_songs(spark, data_dir))


def segment_feature_means_job(spark, data_dir):
    return segment_feature_means(joined_songs(spark, data_dir))


def artist_term_extremes_job(spark, data_dir):
    return artist_term_extremes(joined_songs(spark, data_dir))


def song_profile_job(spark, data_dir):
    """Profile of the most common title, renamed."""
    songs = joined_songs(spark, data_dir)
    return song_profile(songs, most_common_title(songs), "Cover Version")


def yearly_trends_job(spark, data_dir):
    return yearly_trends(joined_songs(spark, data_dir))


def song_reports_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole song job: stage the join once, then answer eight questions.

    Answers are returned as (question, key, value) text rows and written as
    ``key<TAB>value`` lines in one folder per question under ``out_dir``
    (a fresh folder under the checkpoint root when not given).
    """
    out_dir = out_dir or scratch_path(spark, "song-reports")
    songs = stage_songs(spark, data_dir)
    answers = {
        "top_artist_by_songs": top_artist_by_songs(songs).select(
            F.col("artist_name").alias("key"), F.col("n").cast("string").alias("value")),
        "loudest_artists": loudest_artists(songs).select(
            F.col("artist_name").alias("key"), F.col("avg_loudness").cast("string").alias("value")),
        "hottest_song": hottest_song(songs).select(
            F.col("title").alias("key"), F.col("hotness").cast("string").alias("value")),
        "top_fade_artist": top_fade_artist(songs).select(
            F.col("artist_name").alias("key"), F.col("total_fade").cast("string").alias("value")),
        "duration_extremes": duration_extremes(songs).select(
            F.col("kind").alias("key"),
            F.concat_ws(" ", "title", F.col("duration").cast("string")).alias("value")),
        "artist_term_extremes": artist_term_extremes(songs).select(
            F.col("kind").alias("key"),
            F.concat_ws(" ", "artist_name", F.col("n_terms").cast("string")).alias("value")),
        "song_profile": song_profile(songs, most_common_title(songs), "Cover Version").select(
            F.col("song_id").alias("key"),
            F.concat_ws(" ", "name", F.col("tempo").cast("string"), "terms").alias("value")),
        "yearly_trends": yearly_trends(songs).select(
            F.col("year").cast("string").alias("key"),
            F.concat_ws(" ", F.col("avg_tempo").cast("string"),
                        F.col("avg_loudness").cast("string")).alias("value")),
    }
    result = None
    for question, df in answers.items():
        folder = f"{out_dir.rstrip('/')}/{question}"
        sink_keyed_text(df, "key", ["value"], folder)
        # The written folder is the answer: read it back instead of recomputing.
        tagged = scan_keyed_text(spark, folder).select(F.lit(question).alias("question"), "key", "value")
        result = tagged if result is None else result.unionByName(tagged)
    return result


# ------------------------------------------------- DuckDB statements of the reports

_FINITE = "CASE WHEN isfinite(TRY_CAST({f} AS DOUBLE)) THEN TRY_CAST({f} AS DOUBLE) END"

JOINED_SONGS_SQL = r"""
WITH a AS (
  SELECT line, string_split(regexp_replace(line, '\|+$', ''), '|') AS f,
         regexp_replace(line, '\|+$', '') AS s
  FROM song_analysis),
m AS (
  SELECT line, string_split(regexp_replace(line, '\|+$', ''), '|') AS f,
         regexp_replace(line, '\|+$', '') AS s
  FROM song_metadata),
ak AS (SELECT f[1] AS song_id, max(line) AS line FROM a WHERE s <> '' AND len(f) = 32 GROUP BY 1),
mk AS (SELECT f[8] AS song_id, max(line) AS line FROM m WHERE s <> '' AND len(f) = 14 GROUP BY 1),
j AS (
  SELECT ak.song_id,
         string_split(regexp_replace(ak.line, '\|+$', ''), '|') AS af,
         string_split(regexp_replace(mk.line, '\|+$', ''), '|') AS mf
  FROM ak JOIN mk ON ak.song_id = mk.song_id)
SELECT song_id,
  """ + ",\n  ".join(
    [_FINITE.format(f=f"af[{p + 1}]") + f" AS {n}" for n, p in ANALYSIS_DOUBLES.items()]
    + [f"af[{p + 1}] AS {n}" for n, p in ANALYSIS_TEXT.items()]
    + [f"af[{p + 1}] AS {n}" for n, p in SEGMENT_LISTS.items()]
    + [f"mf[{p + 1}] AS {n}" for n, p in METADATA_TEXT.items()]
    + [f"TRY_CAST(mf[{METADATA_YEAR + 1}] AS INTEGER) AS year"]
) + "\nFROM j"

_SONGS = "WITH songs AS (" + JOINED_SONGS_SQL + ")\n"

TOP_ARTIST_BY_SONGS_SQL = _SONGS + """
SELECT artist_name, count(*) AS n FROM songs GROUP BY 1 ORDER BY n DESC, artist_name LIMIT 1
"""

LOUDEST_ARTISTS_SQL = _SONGS + """
SELECT artist_name, avg(loudness) AS avg_loudness FROM songs WHERE loudness IS NOT NULL
GROUP BY 1 ORDER BY avg_loudness DESC, artist_name LIMIT 5
"""

HOTTEST_SONG_SQL = _SONGS + """
SELECT title, hotness FROM songs WHERE hotness BETWEEN 0.001 AND 1
ORDER BY hotness DESC, title LIMIT 1
"""

TOP_FADE_ARTIST_SQL = _SONGS + """
SELECT artist_name, sum(fade_in + (duration - fade_out_start)) AS total_fade FROM songs
WHERE fade_in IS NOT NULL AND duration IS NOT NULL AND fade_out_start IS NOT NULL
GROUP BY 1 HAVING sum(fade_in + (duration - fade_out_start)) > 0
ORDER BY total_fade DESC, artist_name LIMIT 1
"""

DURATION_EXTREMES_SQL = _SONGS + """
, t AS (SELECT title, avg(duration) AS d FROM songs WHERE duration IS NOT NULL GROUP BY 1),
u AS (SELECT d, max(title) AS title FROM t GROUP BY d),
r AS (SELECT d, title, row_number() OVER (ORDER BY d) - 1 AS rk, count(*) OVER () AS n FROM u)
SELECT 'shortest' AS kind, title, d AS duration FROM r WHERE rk = 0
UNION ALL SELECT 'longest', title, d FROM r WHERE rk = n - 1
UNION ALL SELECT 'median', title, d FROM r WHERE rk = n // 2
"""

TOP_ENERGETIC_SONGS_SQL = _SONGS + """
, s AS (SELECT song_id, title, CASE WHEN energy > 0 AND danceability > 0 THEN energy * danceability
  WHEN energy > 0 THEN energy WHEN danceability > 0 THEN danceability END AS score FROM songs)
SELECT song_id, title, score FROM s WHERE score IS NOT NULL
ORDER BY score DESC, title, song_id LIMIT 10
"""

_SEG_MEAN = r"""list_avg(list_filter(list_transform(regexp_split_to_array(
  trim(regexp_replace({c}, '[\[\]]', '', 'g')), '[,\s]+'), lambda x: TRY_CAST(x AS DOUBLE)),
  lambda x: isfinite(x)))"""

SEGMENT_FEATURE_MEANS_SQL = _SONGS + ", p AS (SELECT " + ",\n".join(
    _SEG_MEAN.format(c=c) + f" AS {name}" for name, c in SEGMENT_FEATURES.items()
) + " FROM songs)\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS feature, avg({name}) AS avg_value FROM p" for name in SEGMENT_FEATURES
)

ARTIST_TERM_EXTREMES_SQL = _SONGS + r"""
, w AS (SELECT artist_name, CASE WHEN terms = '' THEN [''] WHEN regexp_replace(terms, ' +$', '') = ''
   THEN []::VARCHAR[] ELSE string_split(regexp_replace(terms, ' +$', ''), ' ') END AS ws FROM songs),
c AS (SELECT artist_name, count(DISTINCT term)::INTEGER AS n_terms
      FROM (SELECT artist_name, unnest(ws) AS term FROM w) GROUP BY 1)
SELECT 'unique' AS kind, artist_name, n_terms
FROM (SELECT * FROM c ORDER BY n_terms DESC, artist_name LIMIT 1) WHERE n_terms > 1
UNION ALL
SELECT 'generic', artist_name, n_terms
FROM (SELECT * FROM c ORDER BY n_terms, artist_name DESC LIMIT 1)
"""

SONG_PROFILE_SQL = _SONGS + """
, t AS (SELECT title FROM songs GROUP BY title ORDER BY count(*) DESC, title LIMIT 1)
SELECT song_id, 'Cover Version' AS name, tempo, time_signature, duration, song_key, loudness,
       song_mode, fade_in, fade_out_start, terms, 1.0::DOUBLE AS energy, 1.0::DOUBLE AS danceability
FROM songs WHERE title = (SELECT title FROM t)
"""

YEARLY_TRENDS_SQL = _SONGS + """
SELECT year, avg(tempo) AS avg_tempo, avg(loudness) AS avg_loudness FROM songs
WHERE year > 0 GROUP BY year ORDER BY year
"""

_LINES = r"""
WITH raw AS (
  SELECT 'analysis' AS source, line, regexp_replace(line, '\|+$', '') AS s FROM song_analysis
  UNION ALL
  SELECT 'metadata', line, regexp_replace(line, '\|+$', '') FROM song_metadata),
l AS (SELECT source, line, CASE WHEN s = '' THEN 0 ELSE len(string_split(s, '|')) END AS n_fields,
             string_split(s, '|') AS f FROM raw),
t AS (SELECT source, line, n_fields,
             CASE WHEN source = 'analysis' AND n_fields > 0 THEN f[1]
                  WHEN source = 'metadata' AND n_fields > 7 THEN f[8] END AS song_id,
             (source = 'analysis' AND n_fields = 32) OR (source = 'metadata' AND n_fields = 14) AS ok
      FROM l)
"""

SONG_LINE_QUARANTINE_SQL = _LINES + """
, ids AS (SELECT DISTINCT source, song_id FROM t WHERE ok),
r AS (SELECT *, row_number() OVER (PARTITION BY source, song_id ORDER BY line DESC) AS rn FROM t WHERE ok),
m AS (SELECT r.*, EXISTS (SELECT 1 FROM ids WHERE ids.source <> r.source AND ids.song_id = r.song_id) AS matched
      FROM r)
SELECT source, 'width' AS reason, n_fields::INTEGER AS n_fields, song_id, line FROM t WHERE NOT ok
UNION ALL
SELECT source, 'unmatched', n_fields::INTEGER, song_id, line FROM m WHERE NOT matched
UNION ALL
SELECT source, 'superseded', n_fields::INTEGER, song_id, line FROM m WHERE matched AND rn > 1
"""
