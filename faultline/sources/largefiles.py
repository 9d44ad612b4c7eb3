"""Envelope documents of any size, read by many tasks at once.

Spark splits text files at a separator. With ``}`` as the separator even a document on a single line falls into short
pieces, and no piece begins within an escape or a character. Each piece's quotes and brackets are counted for both cases,
beginning inside or outside a text. Running totals, first within each split of the file and then over the splits, tell
which case holds and how deep each piece lies. Wherever an element of a top-level array has just ended, the document can
be cut. Each part between cuts, of about ``part_bytes``, is completed to a small document that means the same, and
:func:`faultline.sources.envelopes.read_envelopes` reads it like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.session import shared_dir
from faultline.sources.envelopes import examined_files, read_envelopes

PART_BYTES = 1 << 20
_NOT_ONE_OBJECT = "not_json_object"


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _pieces(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """The text between closing braces, with its place and what it opens and closes when it begins outside or inside a text."""
    pieces = (spark.read.option("lineSep", "}").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(path)
              .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
                      F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("piece"), F.col("value").alias("text")))
    # Without escapes, each quote begins or ends a text. Of the rest only brackets matter, which leaves little to search.
    pieces = pieces.withColumn("plain", F.regexp_replace("text", r'(?s)[^"{\[\]\\]++|\\.', ""))
    plain, quotes = F.col("plain"), _count(F.col("plain"), '"')
    counted = [(quotes % 2).alias("odd")]
    for inside, start in enumerate((plain, F.concat(F.lit('"'), plain))):
        outside = F.regexp_replace(start, '"[^"]*+("|$)', "")
        closed = F.when((quotes + inside) % 2 == 0, 1).otherwise(0)  # whether the brace after the piece is outside texts
        counted += [(_count(outside, "{") - closed).alias(f"braces{inside}"),
                    (_count(outside, "[") - _count(outside, "]")).alias(f"brackets{inside}")]
    blank = F.trim(F.translate("text", "\n\r\t", "")) == ""
    counted = pieces.select("path", "size", "split", "piece", "text", (F.octet_length("text") + 1).alias("bytes"), blank.alias("blank"), *counted)
    return counted.checkpoint()  # several steps read the counts


def _by_state(inside: Column, name: str) -> Column:
    return F.when(inside == 0, F.col(f"{name}0")).otherwise(F.col(f"{name}1"))


def _splits(pieces: DataFrame) -> DataFrame:
    """For each split of a file the state at its begin, and the whole file's state at its end."""
    in_split = Window.partitionBy("path", "split").orderBy("piece")
    before = F.coalesce(F.sum("odd").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    moved = pieces.withColumn("before", before)
    totals = [F.sum(F.when(F.col("before") == s, F.col(f"{n}0")).otherwise(F.col(f"{n}1"))).alias(f"{n}{s}") for n in ("braces", "brackets") for s in (0, 1)]
    splits = moved.groupBy("path", "split").agg(
        F.sum("odd").alias("odd"), *totals, F.max("size").alias("size"), F.sum("bytes").alias("bytes"),
        F.max(F.struct("piece", "blank")).alias("last"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path")
    splits = splits.withColumn("inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    for name in ("braces", "brackets"):
        splits = splits.withColumn(name, _by_state(F.col("inside"), name))
    # The file ends with a closing brace, or with blank text for which a brace too many was counted.
    last = F.max(F.struct("split", "last.piece", "last.blank")).over(whole)
    surplus = F.sum("bytes").over(whole) - F.col("size")
    balanced = ((F.sum("odd").over(whole) % 2 == 0) & (F.sum("brackets").over(whole) == 0)
                & (F.sum("braces").over(whole) == -surplus) & ((surplus == 0) | ((surplus == 1) & last["blank"])))
    return splits.select("path", "split", "inside", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in ("braces", "brackets")],
                         balanced.alias("balanced"), F.when((surplus == 1) & last["blank"], last["piece"]).alias("tail"))


def _parts(spark: SparkSession, path: str, glob: str, part_bytes: int) -> DataFrame:
    """Small documents that together hold a file's content: ``path`` (file, part and mark), ``balanced`` and ``content``.

    A part that goes on with an array calls it by its mark, a name that its text can't hold, and puts a 0 before its elements.
    """
    pieces = _pieces(spark, path, glob)
    in_split = Window.partitionBy("path", "split").orderBy("piece")
    so_far, before = in_split.rowsBetween(Window.unboundedPreceding, 0), in_split.rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.join(_splits(pieces), ["path", "split"])
    placed = placed.withColumn("state", (F.col("inside") + F.coalesce(F.sum("odd").over(before), F.lit(0))) % 2)
    depth = {n: F.col(f"{n}_before") + F.sum(_by_state(F.col("state"), n)).over(so_far) for n in ("braces", "brackets")}
    # One brace and one bracket open, outside texts: an element of a top-level array has just ended.
    placed = placed.withColumn("can_cut", (depth["braces"] == 1) & (depth["brackets"] == 1) & ((F.col("state") + F.col("odd")) % 2 == 0))
    step = F.floor(F.coalesce(F.sum("bytes").over(before), F.lit(0)) / part_bytes)
    placed = placed.select("path", "split", "piece", "text", "balanced", "tail", "can_cut", step.alias("step"))
    # The first possible cut of each step is made; a part is named for the place of the cut before it.
    cut = F.when(F.col("can_cut"), F.col("step"))
    latest = F.max(cut).over(before)
    made = F.when(F.col("can_cut") & (latest.isNull() | (latest < F.col("step"))), F.col("split") + F.col("step"))
    placed = placed.withColumn("cut", made).withColumn("part", F.max("cut").over(before))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("path", "split").agg(F.max("cut").alias("cut"))
               .select("path", "split", F.coalesce(F.max("cut").over(earlier), F.lit(-1)).alias("carried")))
    placed = placed.drop("cut").join(carried, ["path", "split"]).withColumn("part", F.coalesce("part", "carried"))

    parts = (placed.where(F.col("tail").isNull() | (F.col("piece") != F.col("tail"))).groupBy("path", "part")
             .agg(F.array_sort(F.collect_list(F.struct("split", "piece", "text", "can_cut"))).alias("pieces"), F.first("balanced").alias("balanced")))
    text = F.concat(F.array_join(F.col("pieces.text"), "}"), F.lit("}"))
    parts = parts.select("path", "part", "balanced", text.alias("text"), F.element_at("pieces", -1)["can_cut"].alias("open"))
    mark = F.when(F.col("part") >= 0, F.md5(F.col("text").cast("binary")))
    content = F.concat(F.when(mark.isNotNull(), F.concat(F.lit('{"'), mark, F.lit('":[0'))).otherwise(""), "text", F.when(F.col("open"), "]}").otherwise(""))
    return parts.select(F.struct("path", "part", mark.alias("mark")).alias("path"), "balanced", content.cast("binary").alias("content"))


def read_large_envelopes(spark: SparkSession, path: str, glob: str = "*.json", part_bytes: int = PART_BYTES) -> tuple[DataFrame, DataFrame]:
    """The records of all envelope files under ``path``, and the files that can't be read, with the reason.

    Gives the rows of :func:`faultline.sources.envelopes.read_envelopes`, whatever a file's size. A file that isn't exactly
    one JSON object gives no records. A task must hold one array element, and whatever lies between two top-level arrays.
    """
    shared_dir(spark)
    parts = _parts(spark, path, glob, part_bytes).checkpoint()
    elements = read_envelopes(parts).checkpoint()

    names = F.filter("names", lambda n: ~n.eqNullSafe(F.col("path.mark")))
    named = examined_files(parts, "balanced").select("path", F.col("path.mark").alias("mark"), names.alias("names"), "reason", "balanced").checkpoint()
    repeated = (named.select("path.path", F.explode("names").alias("name")).groupBy("path", "name").count().where("count > 1")
                .select("path", F.lit("repeated_key").alias("reason")))
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
             .select(F.col("_metadata.file_path").alias("path")))
    bad = (named.where(F.col("reason").isNotNull()).select("path.path", "reason")
           .unionByName(named.where(~F.col("balanced")).select("path.path", F.lit(_NOT_ONE_OBJECT).alias("reason")))
           .unionByName(repeated)
           .unionByName(files.join(named.select("path.path"), "path", "left_anti").select("path", F.lit(_NOT_ONE_OBJECT).alias("reason")))
           .groupBy("path").agg(F.min("reason").alias("reason")))  # in the order in which they are tested

    # Elements of an array that goes on over several parts are numbered on, from one row for each part.
    last = F.element_at("names", -1)
    own = elements.groupBy("path", F.col("envelope_key").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    sizes = (named.withColumn("key", F.when(F.size("names") > 0, last).otherwise(F.col("mark"))).join(own, ["path", "key"], "left")
             .select("path", "mark", F.when(F.size("names") > 0, last).alias("opened"),
                     (F.coalesce("n", F.lit(0)) - F.when(F.size("names") > 0, 0).otherwise(1)).alias("n")))
    earlier = Window.partitionBy("path.path").orderBy("path.part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("total", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    since = F.last(F.when(F.col("opened").isNotNull(), F.col("total")), ignorenulls=True).over(earlier)
    sizes = sizes.select("path", "mark", F.last("opened", ignorenulls=True).over(earlier).alias("going_on"), (F.col("total") - since).alias("offset"))
    goes_on = F.col("envelope_key").eqNullSafe(F.col("mark"))
    records = (elements.join(sizes, "path").where(~goes_on | (F.col("position") > 0))
               .select("path.path", F.when(goes_on, F.col("going_on")).otherwise(F.col("envelope_key")).alias("envelope_key"),
                       F.when(goes_on, F.col("position") - 1 + F.col("offset")).otherwise(F.col("position")).alias("position"), "record"))
    return records.join(bad, "path", "left_anti"), bad
