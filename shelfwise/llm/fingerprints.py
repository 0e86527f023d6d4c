"""Document fingerprints from the words that follow common words.

Common words such as "the" or "und" are spread through running text but rare in
menus and notices.  Each one is an anchor: with the chain of content words that
follows it, it forms one signature of the text.  Where common words are missing,
as in lists, tables and other languages, every content word is an anchor, so the
signatures cover the whole text.  A text's fingerprint is its set
of signatures, which small edits change in few places.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import pinned

#: Common words of English, French, German and Spanish.
ANCHORS = """
the of and to in a is that for it was on with as be by at from this are or an
le la les de des du et un une en que qui dans pour par sur est au il elle
der die das und von zu mit den im ist nicht ein eine auf für sich dem des
el los las del y por para con se su al lo como más
""".split()
CHAIN = 3
#: Content words in a row without a common word before any of them, after which each is an anchor itself.
GAP = 6


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The sorted set of signatures of a whole text, as hashes.

    The start of the text is an anchor too, and the last chains may be shorter
    than ``chain``, so short texts have signatures as well.  A text without a
    content word has one signature, made from all of it.  Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))

    def of_content(content: Column) -> Column:
        def signature(word: Column, i: Column) -> Column:
            following = [F.get(content, i + k)["word"] for k in range(1, chain)]
            common = F.coalesce(*[F.nullif(F.get(content, i - k)["anchor"], F.lit("")) for k in range(GAP)])
            by_common = F.when(word["anchor"].isNotNull(), F.xxhash64(word["anchor"], word["word"], *following))
            return by_common.when(common.isNull(), F.xxhash64(F.lit(""), word["word"], *following))

        return F.array_sort(F.array_distinct(F.filter(F.transform(content, signature), lambda s: s.isNotNull())))

    def of_words(words: Column) -> Column:
        def word(word: Column, i: Column) -> Column:
            before = F.when(i == 0, F.lit("")).otherwise(F.get(words, i - 1))
            return F.struct(word.alias("word"), F.when((i == 0) | before.isin(ANCHORS), before).alias("anchor"))

        content = F.filter(F.transform(words, word), lambda w: ~w["word"].isin(ANCHORS))
        return _with(content, of_content)

    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return _with(_with(words, of_words), lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(text))))


def fingerprint(signatures: Column) -> Column:
    """A short name for a set of signatures: equal sets, and so equal texts, have equal names."""
    return F.md5(F.array_join(signatures.cast("array<string>"), " ").cast("binary"))


def band(signatures: Column, at_least: float) -> Column:
    """The partition by length of a set of signatures; sets that are ``at_least`` alike are in the same or in neighbouring ones."""
    return F.floor(F.log(F.size(signatures).cast("double")) / F.log(F.lit(1 / at_least)) + 1e-9)


def likeness(a: Column, b: Column, at_least: float | None = None) -> Column:
    """Jaccard similarity of two sets of signatures; below ``at_least``, if given, it counts as 0.

    Sets fall into partitions by length, each reaching from one length to that
    length divided by ``at_least``.  Two sets whose partitions are not
    neighbours, or whose lengths alone keep them under ``at_least``, are never
    compared.
    """
    jaccard = _with(F.size(F.array_intersect(a, b)), lambda shared: shared / (F.size(a) + F.size(b) - shared))
    if at_least is None:
        return jaccard
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    apart = (F.abs(band(a, at_least) - band(b, at_least)) > 1) | (small < at_least * large)
    return F.when(apart, 0.0).otherwise(_with(jaccard, lambda j: F.when(j >= at_least, j).otherwise(0.0)))


def matches(documents: DataFrame, id_col: str = "doc_id", signatures: str = "signatures", at_least: float = 0.5) -> DataFrame:
    """``(a, b, likeness)``: the documents whose sets of signatures are ``at_least`` alike (above 0, below 1), with a < b.

    Documents with equal sets are linked to the one with the smallest id, which
    alone is compared with other sets.  Sets are dealt to partitions by length.
    Within a partition and the next, two sets are compared only if they share
    one of their rarest signatures, as all sets that are alike enough do.
    """
    documents = documents.select(F.col(id_col).alias("id"), F.col(signatures).alias("set")).withColumn("name", fingerprint(F.col("set")))
    sets = pinned(documents.groupBy("name").agg(F.min("id").alias("id"), F.first("set").alias("set")), "signature-sets")
    equal = documents.select("name", F.col("id").alias("b")).distinct().join(sets.select("name", F.col("id").alias("a")), "name").where("a < b")

    each = sets.select("id", band(F.col("set"), at_least).alias("band"), F.explode("set").alias("signature"))
    counted = each.join(each.groupBy("signature").agg(F.count("*").alias("n")), "signature")
    ordered = counted.groupBy("id", "band").agg(F.sort_array(F.collect_list(F.struct("n", "signature"))).alias("set"))
    size = F.size("set")
    rarest = F.slice("set", F.lit(1), (size - F.ceil(size * at_least - 1e-9) + 1).cast("int"))
    rare = pinned(ordered.select("id", "band", F.explode(rarest).alias("rare")).where("rare.n > 1").select("id", "band", "rare.signature"), "rare-signatures")
    larger = rare.select(F.col("id").alias("b"), F.col("band").alias("own"), "signature", F.explode(F.array("band", F.col("band") - 1)).alias("band"))
    pairs = rare.withColumnRenamed("id", "a").join(larger, ["signature", "band"]).where("own > band or a < b").select("a", "b").distinct()
    pairs = pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
    near = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), likeness(F.col("x"), F.col("y"), at_least).alias("likeness"))
    return near.where("likeness > 0").unionByName(equal.select("a", "b", F.lit(1.0).alias("likeness")))
