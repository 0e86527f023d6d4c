"""Editions of one book: isbns whose title and author are nearly the same.

Two forms are close when their edit distance is at most a twentieth of the longer
one's length.  No two listings are compared without a reason: a form of length L is
cut into one piece more than the edits it allows, so at least one piece stands
unchanged in every close form, and not far from its place.  Listings meet where such
a piece of the title and one of the author agree, and only those are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import components

#: One edit is allowed for this many characters of the longer form.
PER_EDIT = 20


def _spaced(text: Column) -> Column:
    """Letters, marks and numbers with one space between words."""
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " "))


def _lower(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("&amp;"), F.lit("&"))


def title_form(title: Column) -> Column:
    """Lower-case words of the title without what stands in brackets."""
    return _spaced(F.regexp_replace(_lower(title), r"\([^)]*\)", " "))


def author_form(author: Column) -> Column:
    """Lower-case words of the author's name in code-point order."""
    return F.array_join(F.array_sort(F.split(_spaced(_lower(author)), " ")), " ")


def title_numbers(title: Column) -> Column:
    """All number characters of the title in their order, brackets included."""
    return F.regexp_replace(_lower(title), r"\P{N}+", "")


def _pieces(form: str, length: str = "", shift: str = "") -> str:
    """Pieces of ``form`` as SQL: its own, or with ``length`` and ``shift`` those of a longer form that it may hold."""
    n = length or f"length({form})"
    edits = f"({n} div {PER_EDIT})"
    start = f"(i * {n} div ({edits} + 1))"
    size = f"((i + 1) * {n} div ({edits} + 1) - {start})"
    return f"xxhash64(cast({n} as bigint), cast(i as bigint), substring({form}, cast({start} + {shift or 0} + 1 as int), cast({size} as int)))"


def own_pieces(form: str) -> Column:
    return F.expr(f"transform(sequence(0, length({form}) div {PER_EDIT}), i -> {_pieces(form)})")


def held_pieces(form: str) -> Column:
    """Pieces that a close form of the same or a greater length can have, if this form is to hold them.

    With ``e`` edits in all, the piece numbered ``i`` may follow at most ``i``
    edits or have at most ``e - i`` behind it; otherwise another piece is the
    unchanged one.
    """
    n, own = "n", f"length({form})"
    longest = f"({own} * {PER_EDIT} div {PER_EDIT - 1})"
    edits = f"({n} div {PER_EDIT})"
    low, high = f"greatest(-i, {own} - {n} - ({edits} - i))", f"least(i, {own} - {n} + ({edits} - i))"
    shifts = f"if({low} <= {high}, sequence({low}, {high}), array())"
    pieces = f"transform({shifts}, s -> {_pieces(form, n, 's')})"
    return F.expr(f"array_distinct(flatten(flatten(transform(sequence({own}, {longest}), n -> transform(sequence(0, {edits}), i -> {pieces})))))")


def close(a: Column, b: Column) -> Column:
    """Whether two forms are at most one edit in ``PER_EDIT`` characters of the longer one apart."""
    return F.levenshtein(a, b) <= F.floor(F.greatest(F.char_length(a), F.char_length(b)) / PER_EDIT)


def linked_forms(forms: DataFrame) -> DataFrame:
    """``a, b``: ids of ``forms(id, numbers, title, author)`` with equal numbers, close titles and close authors."""
    key = lambda: F.xxhash64("numbers", "t", "a").alias("key")
    kept = ["id", "numbers", "title", "author"]

    def keyed(pieces) -> DataFrame:
        titles = forms.select(*kept, F.explode(pieces("title")).alias("t"))
        return titles.select(*kept, "t", F.explode(pieces("author")).alias("a"))

    # Title and author can each have the longer form on either side.
    mixed = forms.select(*kept, F.explode(own_pieces("title")).alias("t")).select(*kept, "t", F.explode(held_pieces("author")).alias("a"))
    other = forms.select(*kept, F.explode(held_pieces("title")).alias("t")).select(*kept, "t", F.explode(own_pieces("author")).alias("a"))
    found = []
    for left, right in ((keyed(own_pieces), keyed(held_pieces)), (mixed, other)):
        x = left.select(key(), *[F.col(c).alias(f"{c}_x") for c in kept])
        y = right.select(key(), *[F.col(c).alias(f"{c}_y") for c in kept])
        same = (F.col("id_x") != F.col("id_y")) & (F.col("numbers_x") == F.col("numbers_y"))
        near = close(F.col("title_x"), F.col("title_y")) & close(F.col("author_x"), F.col("author_y"))
        # Spark judges both sides by the size of the catalogue, without their many pieces, and could send one whole through the driver.
        found.append(x.join(y.hint("merge"), "key").where(same & near).select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")))
    return found[0].unionAll(found[1]).distinct()


def works(catalogue: DataFrame) -> DataFrame:
    """``isbn, work_isbn, n_isbns`` for a catalogue with one row per isbn.

    Listings are linked when their titles and authors are close and the
    numbers in their titles are the same, so volumes stay apart.  A missing or
    empty title or author links nothing.  Listings with the same forms are
    compared once.
    """
    told = catalogue.select("isbn", title_numbers(F.col("book_title")).alias("numbers"), title_form(F.col("book_title")).alias("title"), author_form(F.col("book_author")).alias("author"))
    usable = (F.col("title") != "") & (F.col("author") != "")
    forms = told.where(usable).groupBy("numbers", "title", "author").agg(F.min("isbn").alias("id"))
    joined = components(linked_forms(forms)).select(F.col("node").alias("id"), "component")
    named = forms.join(joined, "id", "left").select("numbers", "title", "author", F.coalesce("component", "id").alias("work_isbn"))
    each = told.join(named, ["numbers", "title", "author"], "left").select("isbn", F.coalesce("work_isbn", "isbn").alias("work_isbn"))
    sizes = each.groupBy("work_isbn").agg(F.count(F.lit(1)).alias("n_isbns"))
    return each.join(sizes, "work_isbn").select("isbn", "work_isbn", "n_isbns")
