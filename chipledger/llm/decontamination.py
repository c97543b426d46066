"""Finding benchmark items in documents, even with other numbers, names and units filled in.

A text's *template* is its words in lower case, with each number, name and unit replaced by a
placeholder of that type. Windows of templates are hashed and joined. Windows that match at one
alignment of item and document form a passage, whose *slots* must then be filled consistently:
what was one value in the item is one value in the document, and different names stay different.

Documents are not expanded into all their windows. Every window contains one of a sparser series of
short *probes*, and only around a probe that the benchmark holds are the windows formed. Everything
here is a Spark column expression or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.llm.corpus import (
    select_ids_and_texts,
    let,
    deduplicate_by_id,
    valid_text,
)
from chipledger.llm.workspace import Workspace

# Words that are replaced by a number or unit placeholder.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer kilometers
    millimetre millimetres centimetre centimetres metre metres kilometre kilometres
    inch inches ft foot feet yard yards mile miles mph kph
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees $ € £ ¥ ₹
    percent % degree degrees °
""".split()

# A word is a run of letters, a number with its separators, or a unit symbol.
_WORD = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++){0,6}+|[$€£¥₹%°]"
_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"
_PASSAGE_KEYS = ["doc_id", "item_id", "reading", "shift"]
_MATCH_COLUMNS = [
    "doc_id",
    "at",
    "words",
    "item_id",
    "reading",
    "item_at",
    "item_length",
    "item_words",
]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_words: int = 13,
    broadcast_probes: int = 2_000_000,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) contained in each document.

    A document contains an item if a single passage covers ``min_words`` of its words, or all of a
    shorter item, either verbatim or with consistent slot substitutions. Any capitalised word is
    treated as a name. Items are also indexed in lowercase to detect all-lowercase and all-uppercase
    copies. Items with fewer than ``window`` words never match, as they are too short to rule out
    chance overlap. Slots alone are also insufficient evidence: a passage needs one window that is
    verbatim or has at most ``window // 2 + 1`` slots. Its other windows then count regardless of
    how many slots they have.

    Null or empty text on either side never matches. Duplicate items count once. An item without an
    id still flags contamination, but is omitted from ``item_ids``. See :mod:`chipledger.llm` for the
    handling of missing document ids, duplicate ids and extra columns. An empty benchmark marks all
    documents as clean, and an empty ``docs`` table returns no rows.

    Args:
        window: Window size in words.
        broadcast_probes: Maximum number of benchmark probes (8 bytes each) to broadcast. Above
            this threshold, a shuffle join is used. Does not affect the results.

    Returns:
        One row per document: ``doc_id``, ``contaminated``, ``item_ids``, ``matched_words`` (in its
        longest passage) and ``reparameterised`` (whether any passage substitutes a slot value).
    """
    if window < 2 or min_words < 1:
        raise ValueError("need a window of at least two words and a positive min_words")
    texts = select_ids_and_texts(deduplicate_by_id(docs))
    with Workspace(docs.sparkSession) as workspace:
        index = workspace.save(_build_benchmark_index(benchmark, window))
        probes = workspace.save(
            index.select(F.explode("probes").alias("probe")).distinct()
        )
        probe_lookup = (
            F.broadcast(probes) if probes.count() <= broadcast_probes else probes
        )
        matches = _document_windows(texts, probe_lookup, window).join(
            index, ["key", "template"]
        )
        if not index.where("mostly_slots").isEmpty():
            seeds = workspace.save(matches.select(_MATCH_COLUMNS))
            matches = seeds.union(_aligned_slot_windows(seeds, texts, index, window))
        contaminated_docs = workspace.keep(
            _passages(matches, min_words)
            .groupBy("doc_id")
            .agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.max("covered").cast("long").alias("matched_words"),
                F.bool_or("refilled").alias("reparameterised"),
            )
        )
    return texts.join(contaminated_docs, "doc_id", "left").select(
        "doc_id",
        F.col("matched_words").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("matched_words").alias("matched_words"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def extract_words(text: Column) -> Column:
    """Tokenise text into words, preserving case."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def template_word(word: Column) -> Column:
    """Replace a number, unit or name with its placeholder, and lowercase any other word."""

    def to_template_token(lower: Column) -> Column:
        suffix = F.substring(word, 2, F.octet_length(word))
        return (
            F.when(((word >= "0") & (word < ":")) | lower.isin(NUMBER_WORDS), _NUMBER)
            .when(lower.isin(UNIT_WORDS), _UNIT)
            .when((word != lower) & (suffix != "") & (suffix == F.lower(suffix)), _NAME)
            .otherwise(lower)
        )

    return let(F.lower(word), to_template_token)


def _with_template_hashes(rows: DataFrame) -> DataFrame:
    """Add ``codes``, the template hashes of ``words``. This is the only step run on every word."""
    return rows.withColumn(
        "codes", F.transform("words", lambda w: F.xxhash64(template_word(w)))
    )


def _hash_template(start: Column, length: int) -> Column:
    """Hash the template of the ``length`` words beginning at ``start``."""
    return F.xxhash64(*(F.get("codes", start + offset) for offset in range(length)))


def _is_mostly_slots(start: Column, window: int) -> Column:
    placeholders = [F.xxhash64(F.lit(slot)) for slot in (_NUMBER, _NAME, _UNIT)]
    slot_count = F.size(
        F.filter(F.slice("codes", start + 1, window), lambda c: c.isin(placeholders))
    )
    return 2 * slot_count > window + 2


def _window_join_key(start: Column, window: int) -> Column:
    """Build a window's join key from its template, plus its words if it is mostly slots.

    Slot-heavy templates, such as a row of numbers, are not selective. Joining on the template alone
    would pair every numeric table in the corpus with every one in the benchmark.
    """
    words = F.transform(F.slice("words", start + 1, window), lambda word: F.lower(word))
    return F.xxhash64(
        _hash_template(start, window), F.when(_is_mostly_slots(start, window), words)
    )


def _starts(length: int, first: int = 0, step: int = 1) -> Column:
    """Explode the start positions of ``length``-word spans, from ``first`` with stride ``step``."""
    last = F.size("codes") - length
    return F.explode(F.when(last >= first, F.sequence(F.lit(first), last, F.lit(step))))


def _probe_shape(window: int) -> tuple[int, int]:
    """Return the probe length in words and the largest stride that puts a probe in every window."""
    length = window // 2 + 1
    return length, window - length + 1


def _build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Index all windows and their probes for each item's original and lowercase variant (``reading``)."""
    length, stride = _probe_shape(window)
    variants = F.explode(F.array(valid_text(), F.lower(valid_text()))).alias("text")
    items = benchmark.select("item_id", variants).withColumn(
        "words", extract_words(F.col("text"))
    )
    start = F.col("item_at")
    return (
        _with_template_hashes(items.select("item_id", "words").distinct())
        .withColumn("reading", F.xxhash64("words"))
        .withColumn("item_at", _starts(window))
        .select(
            "item_id",
            "reading",
            "item_at",
            F.size("words").alias("item_length"),
            F.slice("words", start + 1, window).alias("item_words"),
            _window_join_key(start, window).alias("key"),
            _hash_template(start, window).alias("template"),
            _is_mostly_slots(start, window).alias("mostly_slots"),
            F.array(
                *(_hash_template(start + offset, length) for offset in range(stride))
            ).alias("probes"),
        )
    )


def _document_windows(texts: DataFrame, probes: DataFrame, window: int) -> DataFrame:
    """Return the document windows that contain a benchmark probe."""
    length, stride = _probe_shape(window)
    # A probe's context spans all windows that contain it, so left-pad the words with empty strings.
    padding = stride - 1
    probe_start = F.col("probe_at")
    start = F.col("at")
    words = F.concat(F.array_repeat(F.lit(""), padding), extract_words(F.col("text")))
    contexts = (
        _with_template_hashes(texts.select("doc_id", words.alias("words")))
        .withColumn("probe_at", _starts(length, padding, stride))
        .select(
            "doc_id",
            "probe_at",
            _hash_template(probe_start, length).alias("probe"),
            *(
                F.slice(n, probe_start - padding + 1, padding + window).alias(n)
                for n in ("words", "codes")
            ),
        )
    )
    return (
        contexts.join(probes, "probe")
        .withColumn("at", _starts(window))
        .select(
            "doc_id",
            (probe_start - 2 * padding + start).alias("at"),
            F.slice("words", start + 1, window).alias("words"),
            _window_join_key(start, window).alias("key"),
            _hash_template(start, window).alias("template"),
        )
    )


def _aligned_slot_windows(
    seeds: DataFrame, texts: DataFrame, index: DataFrame, window: int
) -> DataFrame:
    """Find slot-heavy windows that match with substituted values at the seed alignments."""
    # Key on `reading`: items that share a variant have identical windows, and item_id may be null.
    slot_heavy_windows = index.where("mostly_slots")
    start = F.col("at")
    positions = slot_heavy_windows.groupBy("reading").agg(
        F.collect_set("item_at").alias("places")
    )
    alignments = (
        seeds.select("doc_id", "reading", (start - F.col("item_at")).alias("shift"))
        .distinct()
        .join(positions, "reading")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("reading", "shift", "places")).alias("alignments"))
    )
    aligned_docs = texts.join(alignments, "doc_id").withColumn(
        "words", extract_words(F.col("text"))
    )
    windows = (
        aligned_docs.select("doc_id", "words", F.inline("alignments"))
        .withColumn("item_at", F.explode("places"))
        .withColumn("at", F.col("item_at") + F.col("shift"))
        .where(start.between(0, F.size("words") - window))
        .withColumn("words", F.slice("words", start + 1, window))
    )
    templates = _with_template_hashes(windows).withColumn(
        "template", _hash_template(F.lit(0), window)
    )
    matches = templates.join(slot_heavy_windows, ["reading", "item_at", "template"])
    return matches.where(F.col("key") != _window_join_key(F.lit(0), window)).select(
        _MATCH_COLUMNS
    )


def _passages(matches: DataFrame, min_words: int) -> DataFrame:
    """Return the alignments with sufficient item coverage. Group size is bounded by the item size."""

    def build_word_pair(item_word: Column, offset: Column) -> Column:
        return F.struct(
            (F.col("item_at") + offset).alias("at"),
            let(template_word(item_word), lambda t: F.when(t.startswith("<"), t)).alias(
                "slot"
            ),
            F.lower(item_word).alias("was"),
            F.lower(F.col("words")[offset]).alias("now"),
        )

    def count_distinct(condition: Column, *fields: str) -> Column:
        return F.size(F.collect_set(F.when(condition, F.struct(*fields))))

    paired = matches.select(
        "*",
        (F.col("at") - F.col("item_at")).alias("shift"),
        F.transform("item_words", build_word_pair).alias("pairs"),
    ).withColumn("verbatim", F.forall("pairs", lambda pair: pair["was"] == pair["now"]))
    is_slot = F.col("slot").isNotNull()
    is_name = F.col("slot") == _NAME
    is_consistent = (
        count_distinct(is_slot, "slot", "was", "now")
        == count_distinct(is_slot, "slot", "was")
    ) & (count_distinct(is_name, "was", "now") == count_distinct(is_name, "now"))
    threshold = F.least(F.max("item_length"), F.lit(min_words))
    coverage = count_distinct(F.lit(True), "at")
    is_match = (is_consistent & (coverage >= threshold)) | (
        count_distinct(F.col("verbatim"), "at") >= threshold
    )
    return (
        paired.select(*_PASSAGE_KEYS, "item_length", "verbatim", F.inline("pairs"))
        .groupBy(_PASSAGE_KEYS)
        .agg(
            coverage.alias("covered"),
            (~F.bool_and("verbatim")).alias("refilled"),
            is_match.alias("contains"),
        )
        .where("contains")
    )
