"""Removal of repeated lines, slightly altered ones included.

Lines are normalised and equal ones counted as one. Each distinct line gets a SimHash of its words, cut into
blocks: by the pigeonhole principle, lines whose hashes differ in fewer bits than there are blocks agree
on a whole block. This links most groups early. A line within k edits of another also holds one of that
line's k + 1 segments unchanged, at most k places away; a join on segments finds every pair still apart.
Pairs are verified by edit distance, links close into groups, and each group keeps its first occurrence.
Everything runs as built-in column functions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopbeat.llm.columns import set_aside
from shopbeat.llm.components import connected_groups
from shopbeat.workspace import run_folder

_BITS, _HASHES = 60, 2  # bits taken of each word hash, and hashes of a word
_LANE, _WIDE = 10, 30  # bits of a counter in a part of a line, and in a whole line
_PART = (1 << _LANE) - 1  # words of a part
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"  # letters that count as words


def normalized(line: Column) -> Column:
    """Lower-case letters and digits, other characters as single spaces."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N} ][^\p{L}\p{N}]*+| [^\p{L}\p{N}]++", " "))


def _packed(values: int, width: int) -> Column:
    """A long with the given value in every ``width`` bits."""
    return F.lit(sum(values << at for at in range(0, _BITS, width)))


def _simhash_blocks(forms: DataFrame) -> DataFrame:
    """``(id, length, words, blocks)``: the majority bits of the word hashes of each line, as four numbers.

    Bits are counted in packed counters, six to a long within parts of a line that cannot overflow them, then
    two to a long over the parts.
    """
    words = forms.select("id", F.length("form").alias("length"), F.posexplode(F.split("form", " ")).alias("at", "word"))
    words = words.select("id", "length", F.expr(f"at div {_PART}").alias("part"), F.xxhash64("word").alias("h0"))
    words = words.withColumn("h1", F.xxhash64("h0"))
    parts = words.groupBy("id", "length", "part").agg(F.count("*").alias("words"), *(
        F.sum(F.shiftrightunsigned(f"h{n}", shift).bitwiseAND(_packed(1, _LANE))).alias(f"p{n}_{shift}")
        for n in range(_HASHES) for shift in range(_LANE)))
    lines = parts.groupBy("id", "length").agg(F.sum("words").alias("words"), *(
        F.sum(F.shiftrightunsigned(f"p{n}_{bit % _LANE}", bit - bit % _LANE).bitwiseAND(_packed(_PART, _WIDE))).alias(f"s{n}_{bit}")
        for n in range(_HASHES) for bit in range(_WIDE)))

    def block(n: int, half: int) -> Column:
        counts = (F.shiftrightunsigned(f"s{n}_{bit}", half * _WIDE).bitwiseAND(F.lit((1 << _WIDE) - 1)) for bit in range(_WIDE))
        return reduce(add, (F.when(2 * count > F.col("words"), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
                            for bit, count in enumerate(counts)))

    return lines.select("id", "length", "words", F.array(*(block(n, half) for n in range(_HASHES) for half in range(2))).alias("blocks"))


def _links(forms: DataFrame, similarity: float, least_words: int) -> DataFrame:
    """Pairs of distinct lines ``(a, b)`` within the edit distance, enough to connect every group."""
    hashed = _simhash_blocks(forms).where(F.col("words") >= least_words)
    keys = hashed.select("id", "length", F.posexplode("blocks").alias("nth", "block"))
    bucket = Window.partitionBy("nth", "block")
    line = F.struct("id", "length")
    pairs = keys.withColumns({
        "head": F.min(line).over(bucket),
        "before": F.lag(line).over(bucket.orderBy(F.xxhash64("id", "nth"), "id")),
    }).select("id", "length", F.explode(F.array("head", "before")).alias("other")).where("id != other.id")
    # lines whose lengths differ by more than the distance need no look at their texts
    pairs = pairs.where(f"abs(length - other.length) <= floor({_share(similarity)} * greatest(length, other.length))")
    pairs = pairs.select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct()
    return _verified(forms, pairs, similarity)


def _share(similarity: float) -> str:
    """The share of a line that may differ, as an exact decimal."""
    return f"{1 - similarity:.9f}"


def _verified(forms: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are within the edit distance."""
    both = pairs.join(forms.toDF("a", "left"), "a").join(forms.toDF("b", "right"), "b")
    allowed = f"cast(floor({_share(similarity)} * greatest(length(left), length(right))) as int)"
    return both.where(f"levenshtein(left, right, {allowed}) >= 0").select("a", "b")


def _links_between(forms: DataFrame, groups: DataFrame, similarity: float, least_words: int) -> DataFrame:
    """All pairs ``(a, b)`` of lines within the edit distance that are in different groups."""
    share = _share(similarity)
    lines = forms.where(F.size(F.split("form", " ")) + F.regexp_count("form", F.lit(_UNSPACED)) >= least_words)
    lines = lines.join(groups, "id", "left").select(
        "id", F.coalesce("group", "id").alias("group"), "form", F.length("form").alias("length"),
        F.expr(f"cast(floor({share} * length(form)) as int)").alias("edits"))
    # lines are met by size, a power of two; no segment of a line of that size or more is shorter than its seed
    size, seed = "cast(floor(log2({})) as int)", f"cast(floor(shiftleft(1, size) / ({share} * shiftleft(1, size) + 1)) as int)"
    key = F.expr("xxhash64(size, bucket, seed)").alias("key")
    width = "greatest(1, shiftleft(1, size) div 4)"
    held = lines.withColumn("size", F.expr(size.format("length"))).select(
        "id", "group", "length", "size",
        F.posexplode(F.expr(f"regexp_extract_all(form, concat('(?=(.{{', {seed}, '}})).'), 1)")).alias("at", "seed"))
    held = held.withColumn("bucket", F.expr(f"at div {width}")).select(key, "id", "group", "length", "at")
    cut = lines.where("edits > 0").withColumn("size", F.explode(F.expr(
        f"sequence({size.format('length - edits')}, {size.format('length')})")))
    cut = cut.withColumn("at", F.explode(F.expr("transform(sequence(0, edits), n -> cast(bigint(n) * length div (edits + 1) as int))")))
    cut = cut.withColumn("seed", F.expr(f"substring(form, at + 1, {seed})")).withColumn("bucket", F.explode(F.expr(
        f"sequence(greatest(0, at - edits) div {width}, (at + edits) div {width})")))
    cut = cut.select(key, "id", "group", "length", "edits", "at")
    near = F.expr("""a.key = b.key and a.group != b.group and b.length between a.length - a.edits and a.length
                     and abs(a.at - b.at) <= a.edits""")
    pairs = cut.alias("a").join(held.alias("b"), near).select(
        F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
    return _verified(forms, pairs, similarity)


def remove_repeated_lines(documents: DataFrame, similarity: float = 0.9, least_words: int = 5) -> DataFrame:
    """The documents without lines that repeat an earlier line, and ``n_lines_removed``.

    Lines are equal when their normalised forms are, and alike when those have ``least_words`` words or more
    and an edit similarity of at least ``similarity``; letters of scripts without spaces count as words. Groups are closed under likeness. The first line of a
    group, by id and then by place in the text, stays as it is; lines without letters or digits always stay.
    ``documents`` has ``doc_id`` and ``text``, and all columns are kept, save that ``n_lines_removed`` is new. A
    null text stays null, and a document without an id keeps all its lines. Rows that repeat an id lose the same
    lines. Forms are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    folder = f"{run_folder(spark, 'lines')}/places"
    documents = documents.drop("n_lines_removed")
    names, documents = documents.columns, set_aside(documents, "doc_id", "text")
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "raw"))
    lines = lines.select("doc_id", "line", normalized(F.col("raw")).alias("form")).withColumn(
        "id", F.when(F.col("form") != "", F.xxhash64("form")))
    forms = lines.where("id is not null").groupBy("id").agg(F.first("form").alias("form"))
    groups = connected_groups(_links(forms, similarity, least_words)).checkpoint()
    rest = _links_between(forms, groups, similarity, least_words)
    groups = connected_groups(rest.unionByName(groups.select(F.col("id").alias("a"), F.col("group").alias("b")))).checkpoint()

    lines.select("doc_id", "line", "id").join(groups, "id", "left").select(
        "doc_id", "line", F.coalesce("group", "id").alias("group")).write.parquet(folder)
    places = spark.read.parquet(folder)
    place = F.struct("doc_id", "line")
    first = places.where("group is not null").groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("lines"))
    marked = places.join(first.where("lines > 1"), "group", "left").withColumn(
        "gone", F.coalesce(place != F.col("first"), F.lit(False)))
    marks = marked.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("line", "gone"))).alias("_lines"))
    marks = marks.where(F.exists("_lines", lambda x: x["gone"]))
    kept = F.filter(F.split("text", "\n"), lambda _, at: ~F.get("_lines", at)["gone"])
    removed = F.size(F.filter("_lines", lambda x: x["gone"]))
    return documents.join(marks, "doc_id", "left").select(
        *(F.when(F.col("_lines").isNull(), F.col(x)).otherwise(F.array_join(kept, "\n")).alias(name) if x == "text"
          else F.col(x).alias(name) for x, name in zip(documents.columns, names, strict=True)),
        F.coalesce(F.when(F.col("_lines").isNotNull(), removed), F.lit(0)).alias("n_lines_removed"))
