"""Detect benchmark contamination in documents, including items whose numbers, names or units have been changed.

Both sides are normalized to *templates*: lower-case words, with a typed placeholder in each slot. Sliding windows over
the templates are joined on their hashes, and matches at the same offset form an *alignment*. A true re-parameterisation
substitutes values consistently, which distinguishes it from text that only shares the structure. Everything runs in
Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propense.llm.texts import sanitize_text
from propense.operators.joins import broadcast_if_small
from propense.sources.workspace import store

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Units of length, mass, volume, time, money and proportion. Plurals are added in UNITS.
_UNIT_WORDS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare
    milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee percent degree
""".split()
_UNIT_FORMS = "mm cm km ft inch inches foot feet mg kg lb lbs oz ml sec min hr hrs mph kph yen $ € £ ¥ % °".split()
UNITS = [*_UNIT_WORDS, *(f"{word}s" for word in _UNIT_WORDS), *_UNIT_FORMS]

# A token is a kana or ideograph, up to three consecutive capitalised words, any other word, a number or a unit symbol.
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_TOKEN_PATTERN = "|".join(
    [
        r"[぀-ヿ一-鿿]",
        rf"{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{0,2}}",
        r"[\p{L}\p{M}]++",
        r"\p{N}++(?:[.,]\p{N}++){0,4}",
        "[$€£¥%°]",
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    min_item_tokens: int = 4,
) -> DataFrame:
    """Return (doc_id, text_hash, item_id, coverage, verbatim) for each ``benchmark`` (item_id, text) item in ``docs``.

    An item has leaked if matching windows cover at least ``min_tokens`` of its tokens or a ``min_coverage`` fraction of
    them. A window matches if it is verbatim (ignoring punctuation, in its original case or all in one case), or if at
    least half of it is literal words and its alignment is consistent: each item value has a single replacement, and
    distinct names stay distinct. Windows with fewer literal words also include their values in the join key, so that
    numeric tables do not all join with each other.

    Items shorter than ``window_size`` are matched whole. Items under ``min_item_tokens``, including null or empty ones,
    are indistinguishable from ordinary prose and never match. Null and empty documents never match either, and
    duplicate rows on either side count once. Only the items' window hashes are broadcast, and only if their measured
    size is small enough.
    """
    items = store(
        _build_benchmark_windows(benchmark, window_size, min_item_tokens),
        "item-windows",
    )
    widths = [width for (width,) in items.select("width").distinct().collect()]
    texts = docs.select(
        "doc_id", _text_hash().alias("text_hash"), sanitize_text("text").alias("text")
    )
    matches = (
        _hash_windows(
            _build_templates(texts).withColumn(
                "width", F.explode(F.lit(widths or [window_size]))
            )
        )
        .select(
            "doc_id",
            "text_hash",
            "start",
            "width",
            "window",
            F.slice("tokens", "start", "width").alias("found"),
        )
        .join(
            broadcast_if_small(items.select("window", "is_vague").distinct()), "window"
        )
        .withColumn("found", F.transform("found", lambda token: F.lower(token)))
        .withColumn("pinned", _hash_slot_heavy_window("found"))
        .join(
            items.withColumn("pinned", _hash_slot_heavy_window("values")),
            ["window", "width", "is_vague", "pinned"],
        )
    )

    group_keys = ["doc_id", "text_hash", "item_id", "wording", "item_tokens"]
    slots = F.filter(
        F.arrays_zip("kinds", "values", "found"), lambda slot: _is_slot(slot["kinds"])
    )
    span = F.struct(
        "item_start",
        "width",
        "is_specific",
        (F.col("found") == F.col("values")).alias("is_verbatim"),
    )
    alignments = matches.groupBy(*group_keys, F.col("start") - F.col("item_start")).agg(
        F.collect_set(span).alias("spans"),
        _union_arrays(F.collect_set(slots)).alias("slots"),
    )
    checked_alignments = alignments.withColumn(
        "is_consistent", _is_consistent_substitution(F.col("slots"))
    )
    matched_spans = F.filter(
        "spans",
        lambda s: s["is_verbatim"] | (s["is_specific"] & F.col("is_consistent")),
    )
    verbatim_spans = F.filter("spans", lambda s: s["is_verbatim"])
    token_counts = checked_alignments.groupBy(*group_keys).agg(
        _count_covered_tokens(matched_spans).alias("matched"),
        _count_covered_tokens(verbatim_spans).alias("copied"),
    )
    coverage = F.col("matched") / F.col("item_tokens")
    is_verbatim = F.col("copied") == F.col("matched")
    leaks = token_counts.filter(
        (F.col("matched") >= min_tokens) | (coverage >= min_coverage)
    )
    best_match = F.max(
        F.struct(coverage.alias("coverage"), is_verbatim.alias("verbatim"))
    ).alias("best")
    return (
        leaks.groupBy("doc_id", "text_hash", "item_id")
        .agg(best_match)
        .select("doc_id", "text_hash", "item_id", "best.*")
    )


def build_contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Report each row's ``contaminated`` flag, matched items, maximum coverage and whether any item was altered."""
    leaks_per_doc = leaks.groupBy(F.struct("doc_id", "text_hash").alias("row")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.bool_or(~F.col("verbatim")).alias("reparameterised"),
    )
    return (
        docs.select("doc_id", _row_fingerprint().alias("row"))
        .join(leaks_per_doc, "row", "left")
        .select(
            "doc_id",
            F.col("coverage").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated_docs(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``leaks``, unchanged."""
    contaminated_keys = broadcast_if_small(
        leaks.select(F.struct("doc_id", "text_hash").alias("row"))
    )
    return docs.join(
        contaminated_keys, _row_fingerprint() == contaminated_keys["row"], "left_anti"
    )


def _text_hash() -> Column:
    return F.xxhash64("text")


def _row_fingerprint() -> Column:
    """Build a join key that distinguishes rows even when their ids are null or duplicated."""
    return F.struct("doc_id", _text_hash().alias("text_hash"))


def _hash_slot_heavy_window(values_col: str) -> Column:
    """Hash a window's values if it is mostly slots; return 0 otherwise."""
    return F.when(F.col("is_vague"), F.xxhash64(values_col)).otherwise(0)


def _classify_token(token: Column) -> Column:
    word = F.lower(token)
    placeholder = F.when(token.rlike(r"^\p{N}"), NUMBER).when(
        token.rlike(r"^\p{Lu}\p{Ll}"), NAME
    )
    return placeholder.when(word.isin(UNITS), UNIT).otherwise(word)


def _is_slot(kind: Column) -> Column:
    return kind.isin(NUMBER, NAME, UNIT)


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its raw ``tokens`` and a ``template`` holding the hash of each token's kind."""
    tokenized = texts.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    return tokenized.withColumn(
        "template",
        F.transform("tokens", lambda token: F.xxhash64(_classify_token(token))),
    )


def _hash_windows(templates: DataFrame) -> DataFrame:
    """Explode to one ``window`` hash per ``start``. A text shorter than ``width`` yields one that never matches."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("template") - F.col("width") + 1, F.lit(1))
    )
    window_hash = F.xxhash64(F.slice("template", "start", "width"))
    return templates.withColumn("start", F.explode(starts)).withColumn(
        "window", window_hash
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, min_item_tokens: int
) -> DataFrame:
    # Names cannot be detected in a lower-cased copy, so also index each item in lower case for verbatim matches.
    variants = F.posexplode(
        F.array(sanitize_text("text"), F.lower(sanitize_text("text")))
    ).alias("is_lowered", "text")
    items = (
        benchmark.select("item_id", variants)
        .groupBy("item_id", "text")
        .agg(F.min("is_lowered").alias("lowered"))
    )
    items = _build_templates(items.withColumn("wording", _text_hash()))
    items = items.withColumns(
        {
            "item_tokens": F.size("tokens"),
            "width": F.least(F.size("tokens"), F.lit(window_size)),
        }
    )
    tokens = F.slice("tokens", "start", "width")
    kinds = F.transform(tokens, _classify_token)
    is_slot_heavy = 2 * F.size(F.filter(kinds, _is_slot)) > F.col("width")
    return _hash_windows(
        items.filter(F.col("item_tokens") >= max(min_item_tokens, 1))
    ).select(
        "window",
        "width",
        "item_id",
        "wording",
        "item_tokens",
        F.col("start").alias("item_start"),
        kinds.alias("kinds"),
        F.transform(tokens, lambda token: F.lower(token)).alias("values"),
        is_slot_heavy.alias("is_vague"),
        ((F.col("lowered") == 0) & ~is_slot_heavy).alias("is_specific"),
    )


def _is_consistent_substitution(slots: Column) -> Column:
    """Check that distinct (kind, value, replacement) triples give each value one replacement, one-to-one for names."""
    names = F.filter(slots, lambda slot: slot["kinds"] == NAME)
    originals = F.transform(slots, lambda slot: F.concat(slot["kinds"], slot["values"]))
    return _has_no_duplicates(originals) & _has_no_duplicates(names["found"])


def _has_no_duplicates(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)


def _union_arrays(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(arrays))


def _count_covered_tokens(spans: Column) -> Column:
    """Return an aggregate expression counting the item tokens covered by any of the group's spans."""
    positions = F.transform(
        spans,
        lambda span: F.sequence(
            span["item_start"], span["item_start"] + span["width"] - 1
        ),
    )
    return F.size(_union_arrays(F.collect_set(_union_arrays(positions))))
