"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Each template element is either a word hash or one of these placeholders.
_NUMBER, _NAME, _UNIT, _PRONOUN = range(4)
_MAX_SLOT_SHARE = 5 / 8

# A run of letters, a number with its separators, or a percent or currency sign.
_TOKEN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+|[%\p{Sc}]"

_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature and money. Names also match with an "s".
_UNIT_SYMBOLS = (
    "mm cm m km ft mi mg g kg oz lb lbs ml l ms sec min h hr mph kph % $ € £ ¥".split()
)
_UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot
    feet yard mile milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre
    cup pint quart gallon second minute hour day week month year degree percent cent dollar euro
""".split()
_UNITS = [*_UNIT_SYMBOLS, *_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES)]

# Pronouns get a placeholder because they change when a name is substituted.
_PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)

# Common sentence-initial words, which are not treated as names when capitalised.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does during each every
    explain find for from given how i if in is it let of on solve suppose that the then there these
    this to we what when where which while who why with you
""".split()

# Also exclude instruction verbs, which may be all that distinguishes a task from a list of numbers.
_SENTENCE_STARTERS += """
    add arrange average compare convert count determine divide estimate evaluate express factor list
    multiply order rank reduce round simplify sort subtract sum write
""".split()


def template_windows(texts: DataFrame, *widths: int) -> DataFrame:
    """Return one row per sliding window of ``width`` words in ``text``, keeping the other columns.

    ``start`` is the 1-based word position, ``key`` is the template hash, and ``values`` holds the
    hashes of the numbers, names and units in its slots. A window that is mostly slots would match
    any numeric table or list of names, so it is flagged ``is_slot_heavy``, its key hashes the
    literal words, and its values are empty. ``shape`` is always the template hash, ``fixed_words``
    counts the non-slot words, and ``is_whole`` marks a window covering all ``text_size`` words.
    """
    other_cols = [column for column in texts.columns if column != "text"]
    width = col("width")
    last_start = size("words") - width + 1
    windows = (
        _with_templates(texts)
        .withColumn("width", explode(lit(list(widths))))
        .withColumn(
            "start", explode(when(last_start > 0, sequence(lit(1), last_start)))
        )
        .withColumn("values", array_remove(F.slice("values", "start", width), 0))
    )
    is_specific = size("values") <= width * _MAX_SLOT_SHARE
    template, words = (F.slice(name, "start", width) for name in ("template", "words"))
    return windows.select(
        *other_cols,
        "start",
        "width",
        (last_start == 1).alias("is_whole"),
        xxhash64(when(is_specific, template).otherwise(words)).alias("key"),
        when(is_specific, col("values")).otherwise(array()).alias("values"),
        (~is_specific).alias("is_slot_heavy"),
        xxhash64(template).alias("shape"),
        (width - size("values")).alias("fixed_words"),
        size("words").alias("text_size"),
    )


def template_spans(texts: DataFrame) -> DataFrame:
    """Return ``shape`` and ``values`` for each of the ``spans`` (``start``, ``width``) in ``text``.

    Out-of-bounds spans are dropped.
    """
    other_cols = [column for column in texts.columns if column not in ("text", "spans")]
    start = col("span.start")
    width = col("span.width")
    return (
        _with_templates(texts)
        .withColumn("span", explode("spans"))
        .filter(start.between(1, size("words") - width + 1))
        .select(
            *other_cols,
            xxhash64(F.slice("template", start, width)).alias("shape"),
            array_remove(F.slice("values", start, width), 0).alias("values"),
        )
    )


def _with_templates(texts: DataFrame) -> DataFrame:
    return (
        texts.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN), 0))
        .withColumn("words", transform("tokens", lambda token: xxhash64(lower(token))))
        .withColumn("template", zip_with("tokens", "words", _template_token))
        .withColumn("values", zip_with("template", "words", _slot_value))
    )


def _template_token(token: Column, word: Column) -> Column:
    def is_in(vocabulary: Iterable[str]) -> Column:
        return word.isin([expr(f"xxhash64('{term}')") for term in vocabulary])

    # Most words start with a-z, so checking that first short-circuits the regex.
    first_char = F.ascii(token)
    is_capitalised = ~first_char.between(ord("a"), ord("z")) & token.rlike(
        r"^\p{Lu}\p{Ll}"
    )
    return (
        when(is_in(_UNITS), _UNIT)
        .when((first_char <= ord("9")) | is_in(_NUMBER_WORDS), _NUMBER)
        .when(is_in(_PRONOUNS), _PRONOUN)
        .when(is_capitalised & ~is_in(_SENTENCE_STARTERS), _NAME)
        .otherwise(word)
    )


def _slot_value(in_template: Column, word: Column) -> Column:
    return when(in_template.isin(_NUMBER, _NAME, _UNIT), word).otherwise(0)
