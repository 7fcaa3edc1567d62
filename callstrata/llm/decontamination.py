"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Texts are converted to templates that replace those three token types with placeholders. Template windows are joined
on their hash, and each item-document alignment is then verified against the actual tokens. Everything runs in Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from callstrata.llm.corpus import deduplicate_by_key, exclude_ids
from callstrata.operators.joins import join_null_safe, semi_join_null_safe
from callstrata.sources.scratch import (
    keeps_only_result,
    materialise,
    materialise_with_metrics,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words, units, and common words that are not treated as names when capitalised at a sentence start.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
UNIT_SYMBOLS = "$ € £ ¥ % mm cm m km ft mi mg g kg lb lbs oz ml l mph kph min hr feet inches percent yen".split()
UNIT_NOUNS = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile gram kilogram "
    "ounce pound ton tonne milliliter millilitre liter litre cup pint gallon second minute hour day week month year "
    "cent dollar euro rupee degree"
).split()
COMMON_WORDS = (
    "a after all an and are as at be before but by calculate can do does each every find for from given he her his how "
    "i if in is it its no not of on or she so suppose that the their then there these they this to was we were what "
    "when where which while who why will with you"
).split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%]"


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for flagging a document as contaminated.

    Templates are matched in windows of ``window`` tokens. An item is a verbatim match if identical windows cover
    ``verbatim_tokens`` of its tokens, or all of a shorter item. It is a re-parameterised match if template windows cover
    ``min_coverage`` of it, at least ``min_words`` of those tokens are not placeholders, and the slots are consistent:
    every occurrence of a value has the same replacement, and distinct names remain distinct.

    An item shorter than ``window`` is matched in windows of ``short_window`` and must match in full. An item shorter
    than ``short_window`` would cause many false positives, so it only matches a document that contains nothing else.
    The benchmark windows are broadcast if their estimated size is at most ``max_broadcast_bytes``.
    """

    window: int = 8
    short_window: int = 5
    verbatim_tokens: int = 13
    min_coverage: float = 0.8
    min_words: int = 5
    max_broadcast_bytes: int = 2**27

    def __post_init__(self):
        if not 0 < self.short_window <= self.window <= self.verbatim_tokens:
            raise ValueError(
                "short_window, window and verbatim_tokens must be positive and in ascending order"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``reparameterised``, ``item_ids`` and maximum ``coverage`` per document.

    ``benchmark`` needs ``item_id`` and ``text``. Verbatim matching ignores case, punctuation and whitespace; changed
    names are detected by capitalisation. ``reparameterised`` is true if any item matches with different values.
    Null and empty texts never match. Items with identical tokens are reported under their smallest id, which may be null.
    Null and duplicate document ids are handled by ``deduplicate_by_key``. Other columns are ignored.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    leaks_by_doc = find_leaks(docs, benchmark, rules).groupBy("doc_id")
    leak_summary = leaks_by_doc.agg(
        F.max("reparameterised").alias("reparameterised"),
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
    )
    return (
        docs.select("doc_id")
        .join(leak_summary, "doc_id", "left")
        .select(
            "doc_id",
            col("coverage").isNotNull().alias("contaminated"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("coverage", lit(0.0)).alias("coverage"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the documents that ``find_contamination`` reports as uncontaminated, with all columns unchanged."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    return exclude_ids(docs, find_leaks(docs, benchmark, rules), "doc_id")


@keeps_only_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per occurrence of a benchmark item in a document. Document ids must be unique.

    The columns are ``doc_id``, ``item_id``, ``shift`` (the token offset at which the item starts), ``coverage``
    and ``reparameterised``.
    """
    estimated_bytes = 64 * rules.window + 2 * octet_length(concat_ws("", "item_words"))
    index, metrics = materialise_with_metrics(
        _benchmark_windows(benchmark, rules),
        size=F.sum(estimated_bytes),
        short=count_if(col("item_tokens") < rules.window),
    )
    widths = [rules.window, rules.short_window] if metrics["short"] else [rules.window]

    def build_windows(texts: DataFrame) -> DataFrame:
        return _explode_windows(
            _build_templates(texts.select("doc_id", "text")), explode(lit(widths))
        )

    if (metrics["size"] or 0) <= rules.max_broadcast_bytes:
        # Broadcast the index so that documents are scanned once and only the matches are shuffled.
        matches = build_windows(docs).join(broadcast(index), "hash")
        return _filter_contaminated_alignments(
            matches.withColumn("words", _slice_window("words")), rules
        )

    # Shuffle only hashes for the full corpus, then re-read the matching documents to get their tokens.
    hash_matches = semi_join_null_safe(
        build_windows(docs).select("doc_id", "hash"), index, ["hash"]
    )
    candidates = semi_join_null_safe(
        docs.select("doc_id", "text"),
        materialise(hash_matches.select("doc_id").distinct()),
        ["doc_id"],
    )
    windows = build_windows(candidates).select(
        "doc_id", "hash", "place", _slice_window("words").alias("words")
    )
    return _filter_contaminated_alignments(
        join_null_safe(windows, index, ["hash"]), rules
    )


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two aligned token arrays: lower-case ``words`` and their ``template``."""

    def to_template_token(token: Column, word: Column) -> Column:
        is_name = (token != word) & ~word.isin(COMMON_WORDS) & (token != upper(token))
        return coalesce(_quantity_placeholder(word), when(is_name, NAME), word)

    tokenised = texts.withColumn(
        "tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    lowercased = tokenised.withColumn(
        "words", transform("tokens", lambda token: lower(token))
    )
    return lowercased.withColumn(
        "template", zip_with("tokens", "words", to_template_token)
    ).drop("tokens")


def _quantity_placeholder(word: Column) -> Column:
    """Return the placeholder for a number or unit, else null. Tokens starting with a digit sort in ["0", ":")."""
    units = [*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]
    return when(((word < ":") & (word >= "0")) | word.isin(NUMBER_WORDS), NUMBER).when(
        word.isin(units), UNIT
    )


def _is_placeholder(kind: Column) -> Column:
    return kind.isin(NUMBER, NAME, UNIT)


def _slice_window(tokens_col: str) -> Column:
    return F.slice(tokens_col, col("place") + 1, col("width"))


def _explode_windows(templates: DataFrame, width: Column) -> DataFrame:
    """Explode rows into sliding windows with ``width``, ``place`` and ``hash``. A shorter template yields one window.

    Each window gets a case-insensitive hash of its words, plus a hash of its template if it contains placeholders.
    """
    num_tokens = size("template")
    starts = when(
        num_tokens > 0, sequence(lit(0), greatest(num_tokens - col("width"), lit(0)))
    )
    windows = templates.withColumn("width", width).withColumn("place", explode(starts))
    hashed = windows.withColumns(
        {
            f"{name}_hash": xxhash64(_slice_window(name))
            for name in ("words", "template")
        }
    )
    hashes = posexplode(array("words_hash", "template_hash")).alias("reading", "hash")
    return hashed.select("*", hashes).filter(
        (col("reading") == 0) | (col("hash") != col("words_hash"))
    )


def _benchmark_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Index the windows of each distinct item. An extra template without name placeholders matches single-case copies.

    Placeholder-only windows are indexed by their words alone; otherwise any table of numbers would match every other.
    """
    items = _build_templates(benchmark.select("item_id", "text")).groupBy("words")
    items = items.agg(
        F.min("item_id").alias("item_id"), collect_set("template").alias("templates")
    )
    caseless_template = transform(
        "words", lambda word: coalesce(_quantity_placeholder(word), word)
    )
    variants = items.withColumn(
        "template", explode(array_union("templates", array(caseless_template)))
    )
    width = when(size("words") < rules.window, rules.short_window).otherwise(
        rules.window
    )
    windows = _explode_windows(
        variants.withColumn("item", xxhash64("words")), width
    ).groupBy(
        "hash",
        "item",
        "item_id",
        size("words").alias("item_tokens"),
        col("place").alias("item_place"),
        _slice_window("words").alias("item_words"),
    )
    # Placeholders sort before letters, so when templates share a hash, min picks the one with name placeholders.
    index = windows.agg(F.min(_slice_window("template")).alias("kinds"))
    return index.filter(
        (col("hash") == xxhash64("item_words")) | ~forall("kinds", _is_placeholder)
    )


def _filter_contaminated_alignments(
    matches: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Group window matches by document, item and offset, and keep alignments that meet the contamination thresholds."""
    aligned_tokens = matches.select(
        "doc_id",
        "item",
        "item_id",
        "item_tokens",
        "item_place",
        (col("place") - col("item_place")).alias("shift"),
        (col("words") == col("item_words")).alias("is_verbatim"),
        posexplode(arrays_zip("kinds", "item_words", "words")).alias("offset", "token"),
    )
    position = col("item_place") + col("offset")
    is_slot = _is_placeholder(col("token.kinds"))
    alignments = aligned_tokens.groupBy(
        "doc_id", "item", "item_id", "item_tokens", "shift"
    ).agg(
        size(collect_set(position)).alias("covered"),
        size(collect_set(when(col("is_verbatim"), position))).alias("verbatim"),
        size(collect_set(when(~is_slot, position))).alias("plain_words"),
        collect_set(when(is_slot, col("token"))).alias("slots"),
    )

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    name_slots = F.filter("slots", lambda slot: slot["kinds"] == NAME)
    has_consistent_slots = all_distinct(col("slots.item_words")) & all_distinct(
        name_slots["words"]
    )
    coverage = col("covered") / col("item_tokens")
    meets_coverage = (coverage >= rules.min_coverage) & (
        col("covered") >= least("item_tokens", lit(rules.window))
    )
    is_template_match = (
        meets_coverage & (col("plain_words") >= rules.min_words) & has_consistent_slots
    )
    is_verbatim_match = col("verbatim") >= least(
        "item_tokens", lit(rules.verbatim_tokens)
    )
    is_reparameterised = is_template_match & exists(
        "slots", lambda slot: slot["words"] != slot["item_words"]
    )
    leaks = alignments.filter(is_verbatim_match | is_template_match)
    return leaks.select(
        "doc_id",
        "item_id",
        "shift",
        coverage.alias("coverage"),
        is_reparameterised.alias("reparameterised"),
    )
