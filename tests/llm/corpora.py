"""Small synthetic test corpora. All texts are handwritten or generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.schemas import LONG, TEXT, struct
from tests.support.frames import create_df

TEXTS_SCHEMA = struct(doc_id=LONG, text=TEXT)
DOCUMENTS_SCHEMA = struct(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
BENCHMARK_SCHEMA = struct(item_id=LONG, text=TEXT)

SYLLABLES = {
    "north": "ska hol vik rud sten bjø ler fjo gård ny".split(),
    "south": "ma ri co lu na te ña bo que za".split(),
    "east": "ки ро на то ва ми ло да шу ж".split(),
}

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    id root group start end length offset ids row rows score lang_pred kept rank selected noise
    removed_spans n_bytes n_tokens fingerprint contaminated words weight payload anchor set0 a.b
    fit
""".split()


def generate_text(seed, num_words: int, language: str = "north") -> str:
    """Generate a single line of random sentences of 3 to 12 words. The last may be shorter."""
    rng = random.Random(f"{language} {seed}")
    sentences = []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(3, 12))
        word_syllables = (
            rng.choices(SYLLABLES[language], k=rng.randint(2, 4))
            for _ in range(sentence_length)
        )
        sentences.append(" ".join(map("".join, word_syllables)).capitalize() + ".")
        num_words -= sentence_length
    return " ".join(sentences)


def replace_words(text: str, num_replacements: int, seed) -> str:
    """Replace ``num_replacements`` randomly chosen words with synthetic ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.randrange(10**4)}"
    return " ".join(words)


def make_edge_case_documents(
    spark, texts: Iterable[str | None]
) -> tuple[DataFrame, dict[int, str]]:
    """Build a randomly ordered DataFrame of ``texts`` plus edge-case rows and conflicting columns.

    Return it with the expected text per id after deduplication, with null texts as empty strings.
    """
    texts = [*texts, None, "", " \t\r\n", "?!", "ø", "ø", "雲雲。🐌 \x00 İẞ"]
    expected_texts = {7 * i - 20: text for i, text in enumerate(texts)} | {
        2**62: "Zzz last"
    }
    rows = [
        *expected_texts.items(),
        (-20, texts[0]),
        (2**62, "Zz lesser"),
        (2**62, None),
        (None, texts[0]),
    ]
    random.Random(0).shuffle(rows)
    docs = create_df(spark, TEXTS_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash"))
    )
    return docs, {doc_id: text or "" for doc_id, text in expected_texts.items()}


def find_connected_components(nodes: Iterable, has_edge: Callable) -> dict:
    """Map each node to the smallest node in its connected component, using brute-force BFS."""
    nodes = sorted(nodes)
    root_by_node = {}
    for start in nodes:
        queue = [] if start in root_by_node else [start]
        root_by_node.setdefault(start, start)
        for node in queue:
            for candidate in nodes:
                if candidate not in root_by_node and has_edge(node, candidate):
                    root_by_node[candidate] = start
                    queue.append(candidate)
    return root_by_node
