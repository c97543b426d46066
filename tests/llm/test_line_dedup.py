"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chipledger.llm import edit_join, line_dedup, queries
from chipledger.llm.arrays import RaggedArray, hash_ranges, lengths_to_offsets
from chipledger.llm.edit_distance import batch_levenshtein, levenshtein, within_edits
from chipledger.llm.line_dedup import dedup_lines, pigeonhole_masks, simhashes
from chipledger.llm.workspace import Workspace
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    replace_words,
    find_connected_components,
)
from tests.support.frames import (
    create_df,
    get_executed_plan,
    read_rows,
    collect_dicts,
    collect_sorted_tuples,
)

many = settings(max_examples=200, deadline=None, database=None)
piece = st.sampled_from(["a", "b", "abcdefghijklmn", "ba" * 10])
text_strategy = st.lists(piece, max_size=14).map("".join)


def edit_distance(left, right):
    """Return the Levenshtein distance. DuckDB counts bytes, so map each character to one first."""
    char_map = {ord(char): 1 + i for i, char in enumerate(set(left + right))}
    pair = [left.translate(char_map), right.translate(char_map)]
    return duckdb.execute("SELECT levenshtein(?, ?)", pair).fetchall()[0][0]


def compute_simhash(hashes):
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@cache
def simhash(line):
    words = [np.frombuffer(word.encode(), np.uint8) for word in set(line.split())]
    return compute_simhash(
        [int(hash_ranges(w, np.array([0]), np.array([len(w)]))[0]) for w in words]
    )


def normalise_line(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def alike(left, right, percent=90):
    max_edits = (100 - percent) * max(len(left), len(right)) // 100
    return (
        abs(len(left) - len(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def brute_force_line_dedup(texts):
    lines = {
        normalise_line(line) for text in texts.values() for line in text.split("\n")
    } - {""}
    component_by_line = find_connected_components(lines, alike)
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        kept_lines = []
        for line in text.split("\n"):
            component = component_by_line.get(normalise_line(line))
            if component is None or component not in seen:
                kept_lines.append(line)
            seen.add(component)
        results.append((doc_id, "\n".join(kept_lines)))
    return results, len(lines) - len(set(component_by_line.values()))


@many
@given(text_strategy, text_strategy)
def test_edit_distance_functions_match_duckdb(left, right):
    distance = edit_distance(left, right)
    assert levenshtein(left, right) == distance
    assert batch_levenshtein(left, [right, left, ""]).tolist() == [
        distance,
        0,
        len(left),
    ]
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


def test_simhash_is_bitwise_majority_for_any_feature_count():
    sizes = np.array([1, 2, 3, 254, 255, 256, 511, 1000])
    hashes = np.random.default_rng(0).integers(0, 2**64, sizes.sum(), np.uint64)
    features = RaggedArray(hashes | 1, lengths_to_offsets(sizes))
    assert simhashes(features).tolist() == [
        compute_simhash(features.row(i).tolist()) for i in range(8)
    ]


@many
@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**6, 10**9, 10**12])
)
def test_similar_hashes_share_a_bucket_for_any_line_count(flipped_bits, num_lines):
    masks = pigeonhole_masks(len(flipped_bits), num_lines)
    assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)
    assert num_lines / 2 ** np.mean([mask.bit_count() for mask in masks]) <= 64


@pytest.mark.parametrize(("max_bits", "block_rows"), [(3, 2048), (6, 6)])
def test_keeps_one_line_per_connected_component(spark, max_bits, block_rows):
    rng = random.Random(3)
    long_text = generate_text(0, 150)
    pool = [
        *(replace_words(long_text, seed % 4, seed) for seed in range(30)),
        " ".join(reversed(long_text.split())),
        *(
            "All rights reserved.",
            "ALL  RIGHTS RESERVED!\r",
            "Page 1",
            "Page 2",
            "",
            "---",
        ),
    ]
    texts = [
        "\n".join([*rng.choices(pool, k=3), generate_text(i, 9), rng.choice(pool)])
        for i in range(1, 40)
    ]
    docs, texts_by_id = make_edge_case_documents(
        spark, [*texts, texts[0], generate_text(50, 20_000), "x\n" * 20_000]
    )
    expected, num_fuzzy_links = brute_force_line_dedup(texts_by_id)
    result_df = dedup_lines(docs, max_bits=max_bits, block_rows=block_rows)
    assert collect_sorted_tuples(result_df, "doc_id", "text") == expected
    assert num_fuzzy_links > 0
    assert sorted(result_df.columns) == sorted(docs.columns)


def test_removes_similar_lines_regardless_of_simhash_distance(spark):
    # Replace every tenth character, the most edits the similarity threshold allows.
    originals = [
        normalise_line(generate_text(num_words, num_words))
        for num_words in (3, 8, 25, 60, 150)
    ]
    copies = [re.sub("(.{9}).", r"\1q", line) for line in originals]
    assert all(
        (simhash(a) ^ simhash(b)).bit_count() > 3 for a, b in zip(originals, copies)
    )
    result_df = dedup_lines(
        create_df(spark, TEXTS_SCHEMA, enumerate(originals + copies))
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == list(
        enumerate(originals + [""] * 5)
    )


def generate_near_duplicate_lines():
    """Generate lines of varying length, with variants above and below the similarity threshold."""
    rng, lines = random.Random(7), set()
    for i, num_words in enumerate([1, 1, 2, 2, 3, 4, 6, 9, 14, 30]):
        for _ in range(6):
            line = normalise_line(generate_text(i, num_words, ["north", "east"][i % 2]))
            for _ in range(rng.randint(0, 1 + len(line) // 8)):
                pos = rng.randrange(len(line))
                line = (
                    line[:pos]
                    + rng.choice(["", "q", "雲"])
                    + line[pos + rng.randint(0, 1) :]
                )
            lines.add(line)
    return sorted(lines)


def assert_links_connect_all_similar(links, lines, percent):
    nodes = range(len(lines))
    expected = find_connected_components(
        nodes, lambda a, b: alike(lines[a], lines[b], percent)
    )
    assert (
        find_connected_components(nodes, lambda a, b: (max(a, b), min(a, b)) in links)
        == expected
    )
    assert links


@pytest.mark.parametrize("percent", [90, 75])
def test_links_similar_pairs_across_blocks(spark, percent):
    lines = generate_near_duplicate_lines()
    df = create_df(spark, TEXTS_SCHEMA, enumerate(lines))
    df = df.selectExpr("doc_id AS id", "text", "length(text) AS length")
    with Workspace(spark) as workspace:
        links = set(
            collect_sorted_tuples(
                edit_join.link_similar(df, percent / 100, workspace, block_size=900)
            )
        )
    assert_links_connect_all_similar(links, lines, percent)


@pytest.mark.parametrize("pairs_at_once", [2, 256])
def test_links_similar_pairs_in_oversized_candidate_sets(monkeypatch, pairs_at_once):
    monkeypatch.setattr(edit_join, "_MISSES", 0)
    monkeypatch.setattr(edit_join, "_CROWD", 0)
    monkeypatch.setattr(edit_join, "_ENTRIES_AT_ONCE", 5)
    monkeypatch.setattr(edit_join, "_PAIRS_AT_ONCE", pairs_at_once)
    lines = generate_near_duplicate_lines()
    batch = pa.record_batch({"id": range(len(lines)), "text": lines})
    links = set(zip(*edit_join._link_block([batch], iter(()), 0.9)))
    assert_links_connect_all_similar(links, lines, 90)


def test_empty_input(no_documents):
    assert collect_sorted_tuples(dedup_lines(no_documents)) == []


def test_query_removes_duplicates_and_keeps_most_distinct_lines(spark, data_root):
    def extract_lines(rows):
        normalised = (
            normalise_line(line)
            for row in rows
            for line in (row["text"] or "").split("\n")
        )
        return list(filter(None, normalised))

    data_dir = str(data_root / "sf0.001")
    after = extract_lines(collect_dicts(queries.fuzzy_line_dedup(spark, data_dir)))
    before = set(extract_lines(read_rows(data_dir, "documents")))
    assert len(after) == len(set(after)) > 0.95 * len(before) and set(after) <= before


@pytest.mark.parametrize("length", [30, 59, 89, 143, 179, 400])
def test_seed_matching_tolerates_adversarial_edits(length):
    # Apply the maximum allowed edits, at strides that corrupt as many sub-segments as possible.
    rng, lines = random.Random(length), []
    for stride in (5, 6, 7.5, 9, 10) * 12:
        line = "".join(rng.choices("abcdefgh雲", k=length))
        variant = list(line)
        for edit in range(length // 10):
            pos = int(edit * stride) + 2
            variant[pos] = rng.choice(["", "q", variant[pos] + "q"])
        lines += [line, "".join(variant)]
    batch = pa.record_batch({"id": range(len(lines)), "text": lines})
    links = sorted(zip(*edit_join._link_block([batch], iter(()), 0.9)))
    assert links == [(i + 1, i) for i in range(0, len(lines), 2)]


def test_skips_full_edit_distance_for_lines_sharing_only_a_prefix(monkeypatch):
    monkeypatch.delattr("chipledger.llm.edit_distance.levenshtein")
    lines = [
        normalise_line(f"{generate_text(0, 25)} {generate_text(i, 200)}")[:600]
        for i in range(1, 9)
    ]
    batch = pa.record_batch({"id": range(len(lines)), "text": lines})
    assert edit_join._link_block([batch], iter(()), 0.9) == ([], [])


def test_uses_one_partition_per_block_without_shuffling_probe_rows(spark, monkeypatch):
    lines = [normalise_line(generate_text(i, 60))[:168] for i in range(50)]
    df = create_df(spark, TEXTS_SCHEMA, enumerate(lines))
    df = df.selectExpr("doc_id AS id", "text", "length(text) AS length")
    map_batches = edit_join.map_batches
    block_partitions = []

    def spy_map_batches(partitioned_df, task, schema):
        assert "Exchange" not in get_executed_plan(partitioned_df)
        block_partitions.extend(
            set(
                collect_sorted_tuples(
                    partitioned_df.selectExpr("block", "spark_partition_id()")
                )
            )
        )
        return map_batches(partitioned_df, task, schema)

    monkeypatch.setattr(edit_join, "map_batches", spy_map_batches)
    with Workspace(spark) as workspace:
        edit_join.link_similar(df, 0.9, workspace, block_size=2500)
    assert sorted(block_partitions) == [(block, 3 - block) for block in range(4)]


def test_repeated_word_lines_match_each_index_entry_once(monkeypatch):
    matches = edit_join._SeedIndex._matches
    candidate_counts = []

    def spy_matches(index, first, sizes, position, check):
        candidate_counts.append(sizes.sum())
        return matches(index, first, sizes, position, check)

    monkeypatch.setattr(edit_join._SeedIndex, "_matches", spy_matches)
    monkeypatch.setattr(edit_join, "_CROWD", 1 << 30)
    lines = [
        "then " * 1000,
        "then " * 950 + "more " * 50,
        "then " * 500 + "else " * 500,
    ]
    batch = pa.record_batch({"id": range(len(lines)), "text": lines})
    assert edit_join._link_block([batch], iter(()), 0.9) == ([1], [0])
    assert sum(candidate_counts) < sum(map(len, lines))


@pytest.mark.parametrize("length", [5, 70, 200, 700])
def test_bounded_levenshtein_is_exact_within_limit(length):
    rng = random.Random(length)
    for _ in range(60):
        left = right = "".join(rng.choices("abc雲", k=length))
        for _ in range(rng.randint(1, 6)):
            pos = rng.randint(0, len(right))
            inserted = rng.choices("aq", k=rng.choice([0, 1, 70]))
            right = (
                right[:pos] + "".join(inserted) + right[pos + rng.choice([0, 1, 70]) :]
            )
        distance = edit_distance(left, right)
        assert {
            levenshtein(left, right, distance + margin) for margin in (0, 1, 300)
        } == {distance}
        assert all(
            levenshtein(left, right, limit) > limit
            for limit in range(distance - 1, -1, -17)
        )


@many
@given(
    st.lists(st.tuples(text_strategy, text_strategy), min_size=1, max_size=5),
    st.integers(0, 120),
)
def test_pairwise_batch_levenshtein_is_exact_within_limit(pairs, limit):
    pairs += [(left, f"雲 {left}"[:-1]) for left, _ in pairs]
    actual = batch_levenshtein(*map(list, zip(*pairs)), limit)
    expected = [min(edit_distance(*pair), limit + 1) for pair in pairs]
    assert np.minimum(actual, limit + 1).tolist() == expected


def test_near_misses_across_indexed_lines_are_verified_in_batches(monkeypatch):
    # Each group has eight lines that differ by one letter, plus eight with a different middle.
    rng, lines = random.Random(1), []
    for _ in range(10):
        head, tail = ("".join(rng.choices("abcdefgh雲", k=80)) for _ in range(2))
        for middle in ("x" * 15 + "y" * 15, "y" * 15 + "x" * 15):
            lines += [head + middle + tail + letter for letter in "abcdefgh"]
    unbatched_calls = []

    def spy_within_edits(left, right, limit):
        unbatched_calls.append(left)
        return within_edits(left, right, limit)

    monkeypatch.setattr(edit_join, "within_edits", spy_within_edits)
    batch = pa.record_batch({"id": range(len(lines)), "text": lines})
    links = sorted(zip(*edit_join._link_block([batch], iter(()), 0.9)))
    assert links == [(i, i - i % 8) for i in range(len(lines)) if i % 8]
    assert len(unbatched_calls) <= 2 * len(lines)


def link_block_and_count_candidates(monkeypatch, lines):
    matches = edit_join._SeedIndex._matches
    candidate_counts = []

    def spy_matches(index, first, sizes, position, check):
        candidate_counts.append(sizes.sum())
        return matches(index, first, sizes, position, check)

    monkeypatch.setattr(edit_join._SeedIndex, "_matches", spy_matches)
    batch = pa.record_batch({"id": range(len(lines)), "text": lines})
    return edit_join._link_block([batch], iter(()), 0.9), sum(candidate_counts)


def test_skips_lookup_of_seeds_unique_to_one_line(monkeypatch):
    rng = random.Random(5)
    lines = ["".join(rng.choices("abcdefgh雲", k=300)) for _ in range(200)]
    links, num_candidates = link_block_and_count_candidates(
        monkeypatch, [*lines, lines[0][5:]]
    )
    assert links == ([200], [0])
    assert num_candidates < 15 * len(lines)


def test_does_not_index_every_occurrence_of_a_repeated_seed(monkeypatch):
    links, num_candidates = link_block_and_count_candidates(
        monkeypatch, ["then " * 4000, "then " * 3900]
    )
    assert links == ([1], [0])
    assert num_candidates < 1000


@pytest.mark.parametrize("crowd", [0, 1 << 30])
@pytest.mark.parametrize("percent", [100, 95, 90, 85, 70, 40])
def test_linking_indexed_and_probe_rows_matches_brute_force(
    monkeypatch, percent, crowd
):
    # Generate lines, some periodic, each with a variant near the edit distance limit.
    rng, lines = random.Random(percent), []
    for length in (1, 2, 7, 19, 20, 31, 40, 80, 81, 90, 100, 179, 300):
        for period in (3, length, length):
            line = variant = ("".join(rng.choices("abcdé雲😀", k=period)) * length)[
                :length
            ]
            for _ in range(length * (100 - percent) // 100 + rng.randint(0, 1)):
                pos = rng.randrange(len(variant))
                variant = (
                    variant[:pos]
                    + rng.choice(["", "q", variant[pos] + "q"])
                    + variant[pos + 1 :]
                    or "q"
                )
            lines += [line, variant]
    lines.sort(key=len)
    monkeypatch.setattr(edit_join, "_CROWD", crowd)
    monkeypatch.setattr(edit_join, "_PLACES_AT_ONCE", 97)
    batch = pa.record_batch({"id": range(len(lines)), "text": lines})
    links = set()
    for start in range(0, len(lines), 5):
        index_batch = batch.slice(start, 5)
        probe_batch = batch.slice(0, start)
        links.update(
            zip(
                *edit_join._link_block(
                    [index_batch], iter([probe_batch]), percent / 100
                )
            )
        )
    assert_links_connect_all_similar(links, lines, percent)


@pytest.mark.parametrize("limits", [{}, {"BLOCK_ROWS": 2}, {"_MOST_SHARD_BYTES": 64}])
def test_prefilter_keeps_every_hash_with_a_near_neighbour(monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(line_dedup, name, value)
    rng = random.Random(2)
    hashes = [rng.getrandbits(24) << 40 for _ in range(600)]
    hashes += [
        h ^ sum(1 << bit for bit in rng.sample(range(64), h % 5)) for h in hashes[:200]
    ]
    hashes = np.array(hashes, np.uint64)
    has_neighbour = (np.bitwise_count(hashes[:, None] ^ hashes) <= 3).sum(axis=1) > 1
    hashes, masks = hashes.view(np.int64), np.array(
        pigeonhole_masks(3, len(hashes)), np.uint64
    )
    batches = [pa.record_batch({"simhash": chunk}) for chunk in np.split(hashes, 8)]
    packed_hashes = pa.concat_batches(
        pa.record_batch(list(columns), ["mask", "shard", "hashes"])
        for columns in line_dedup._pack_hashes(masks, 3, batches)
    ).sort_by([("mask", "ascending"), ("shard", "ascending")])
    candidates = {
        h for (column,) in line_dedup._filter_shards(3, [packed_hashes]) for h in column
    }
    assert (
        candidates >= set(hashes[has_neighbour])
        if limits
        else candidates == set(hashes[has_neighbour])
    )


def test_lines_without_a_simhash_neighbour_are_not_bucketed(spark, monkeypatch):
    link_within_groups = line_dedup.link_within_groups
    bucketed_counts = []

    def spy_link_within_groups(members_df, *args):
        bucketed_counts.append(members_df.select("id").distinct().count())
        return link_within_groups(members_df, *args)

    monkeypatch.setattr(line_dedup, "link_within_groups", spy_link_within_groups)
    lines = [" ".join(f"w{line}x{word}" for word in range(30)) for line in range(40)]
    result_df = dedup_lines(
        create_df(spark, TEXTS_SCHEMA, enumerate([*lines, f"{lines[0]} w0x0"]))
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == list(
        enumerate([*lines, ""])
    )
    assert bucketed_counts == [2, 2]
