import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shardtide.llm import edit_distance, fuzzy_lines, linking
from shardtide.llm.batches import map_batches, splitmix64_mix
from shardtide.llm.edit_distance import edit_similar, edit_similar_pairs, levenshtein
from shardtide.llm.fuzzy_lines import remove_similar_lines
from shardtide.llm.line_signatures import (
    BLOCKS,
    _anchor_hashes,
    line_signatures,
    may_be_similar,
)
from shardtide.llm.packed_buckets import MIN_BUCKET_SPLIT_SIZE, find_shared_buckets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    mutate_words,
    find_connected_components,
    create_documents_df,
    generate_text,
    rank,
    split,
)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def normalise_line(line):
    cleaned = re.sub(f"[{re.escape(string.punctuation)}]", "", line.lower())
    return " ".join(split(re.sub("[0-9]", "0", cleaned)))


def compute_signatures(lines):
    signatures = line_signatures(pa.array(lines)).to_pylist()
    return np.array([np.frombuffer(signature, np.uint8) for signature in signatures])


def compute_signature_blocks(lines):
    return compute_signatures(lines).view(np.uint32)[:, :BLOCKS]


def brute_force_fuzzy_dedup(rows):
    docs = sorted({row[:2] for row in rows}, key=lambda row: rank(row[0]))
    lines = sorted(
        {normalise_line(line) for _, text in docs for line in (text or "").split("\n")}
    )

    def is_similar(a, b):
        max_edits = 15 * max(len(a), len(b)) // 100
        return abs(len(a) - len(b)) <= max_edits and levenshtein(a, b) <= max_edits

    components = find_connected_components(
        lines, [pair for pair in combinations(lines, 2) if is_similar(*pair)]
    )
    seen, results = set(), {}
    for doc_id, text in docs:
        output_lines = []
        input_lines = (text or "").split("\n")
        for line in input_lines:
            if normalise_line(line) not in seen:
                output_lines.append(line)
            seen |= components[normalise_line(line)] - {""}
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(output_lines),
            len(input_lines) - len(output_lines),
        )
    return [results[row[:2]] for row in rows]


def test_keeps_one_line_per_duplicate_group(spark):
    rng = random.Random(0)

    def generate_line():
        return mutate_words(
            generate_text(rng.randrange(25), 14), *rng.sample(range(40), 3)
        )

    rows = [
        *EDGE_CASE_ROWS,
        *((n, "\n".join(generate_line() for _ in range(4))) for n in range(60)),
    ]
    actual = collect_multiset(
        remove_similar_lines(create_documents_df(spark, rows)),
        "doc_id",
        "text",
        "n_removed",
    )
    assert actual == Counter(brute_force_fuzzy_dedup(rows))
    assert sum(n_removed for *_, n_removed in actual.elements()) > 180


def test_multi_word_edits_and_short_lines_match_brute_force(spark):
    # The lines and their mutations are synthetic.
    rng, rows = random.Random(0), []
    for n in range(60):
        long_line = generate_text(n, 20 + n)
        short_line = generate_text(f"short {n}", 2 + n % 5)
        words = long_line.split()
        for pos in rng.sample(range(len(words)), len(words) // 7):
            words[pos] = rng.choice(["", "zygj", f"{words[pos]} pwac"])
        typo_pos = rng.randrange(len(short_line))
        mistyped = (
            short_line[:typo_pos]
            + rng.choice(["", "x", f"x{short_line[typo_pos]}"])
            + short_line[typo_pos + 1 :]
        )
        rows += [
            (n, f"{long_line}\n{short_line}"),
            (100 + n, f"{' '.join(words)}\n{mistyped}"),
        ]
    actual = collect_multiset(
        remove_similar_lines(create_documents_df(spark, rows)),
        "doc_id",
        "text",
        "n_removed",
    )
    assert actual == Counter(brute_force_fuzzy_dedup(rows))
    assert sum(n_removed for *_, n_removed in actual.elements()) > 110


def test_removes_near_duplicates_but_keeps_reordered_words_and_blank_lines(spark):
    line = generate_text(1, 40)
    reordered = " ".join(reversed(line.split()))
    rows = [
        (1, f"Page 1 of 20\n\n{line}\n---"),
        (2, f"PAGE 7  of 31.\r\n\n{mutate_words(line, 3)}\n---\n{reordered}\nown\nown"),
    ]
    first, second = (
        remove_similar_lines(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert (first.text, first.n_lines, first.lines) == (rows[0][1], 4, "extra")
    assert (second.text, second.removed_lines) == (
        f"\n---\n{reordered}\nown",
        [0, 2, 6],
    )


def test_handles_empty_input(spark):
    assert remove_similar_lines(create_documents_df(spark, [])).isEmpty()


def test_signature_is_independent_of_other_lines_in_batch():
    lines = [
        "a",
        "",
        "naïve 漢字 😀",
        *(generate_text(size, size) for size in (1, 3, 9, 300, 6000)),
    ]
    for line, signature in zip(lines, compute_signatures(lines)):
        assert (compute_signatures([line]) == signature).all()
    assert len(line_signatures(pa.array([], pa.string()))) == 0


@settings(deadline=None)
@given(st.text("abé ", max_size=40), st.text("abé ", max_size=40), st.integers(1, 300))
def test_prefilter_accepts_pairs_exactly_at_threshold(left, right, pad_length):
    a = left + "a" * pad_length
    b = right + "a" * pad_length
    threshold = 1 - Fraction(reference_edit_distance(left, right), max(len(a), len(b)))
    assert may_be_similar(
        compute_signatures([a]), compute_signatures([b]), threshold
    ).all()
    assert edit_similar(a, b, threshold)


def test_lines_with_one_changed_word_share_a_block_and_unrelated_lines_do_not():
    lines = [generate_text(n, 12 + n % 50) for n in range(1000)]
    original = compute_signature_blocks(lines)
    mutated = compute_signature_blocks([mutate_words(line, 7) for line in lines])
    assert (original == mutated).any(axis=1).all()
    assert not (original[1:] == original[:-1]).any()


@settings(deadline=None)
@given(st.text("abé ", max_size=80), st.text("abé ", max_size=80), st.integers(0, 100))
def test_edit_similarity_matches_reference_implementation(left, right, threshold_pct):
    shared = generate_text(threshold_pct, 4)
    for a, b in [(left, right), (left + shared + right[:5], right + shared + left[:5])]:
        distance = reference_edit_distance(a, b)
        assert levenshtein(a, b) == distance
        is_similar = 100 * distance <= (100 - threshold_pct) * max(len(a), len(b))
        assert edit_similar(a, b, Fraction(threshold_pct, 100)) == is_similar


def generate_mutated_pairs(lengths, alphabet):
    # The lines and their mutations are synthetic.
    rng = random.Random(0)
    for i, length in enumerate(lengths):
        line = rng.choices(alphabet, k=length)
        shift = length * rng.randrange(6, 10) // 100 if i % 4 == 0 else 0
        mutated = line[shift:] + ["z"] * shift
        for _ in range(0 if shift else rng.randrange(length // 12 + 2)):
            pos = rng.randrange(len(mutated) + 1)
            mutated[pos : pos + rng.randrange(6)] = "x" * rng.randrange(6)
        yield ("".join(line), "".join(mutated))[:: rng.choice([1, -1])]


def test_batched_similarity_matches_exact_levenshtein():
    lengths = [*range(200), *range(200, 1500, 7), *[63, 64, 65, 128] * 20]
    for alphabet in ["ab \0é😀", [chr(0x4E00 + n) for n in range(20_000)]]:
        pairs = list(generate_mutated_pairs(lengths, alphabet))
        expected = [
            100 * levenshtein(a, b) <= 15 * max(len(a), len(b)) for a, b in pairs
        ]
        assert edit_similar_pairs(pairs, Fraction(85, 100)).tolist() == expected
        assert 100 < sum(expected) < len(pairs) - 100


def test_large_batch_rarely_falls_back_to_per_pair_comparison(monkeypatch):
    per_pair_calls = []
    monkeypatch.setattr(
        edit_distance, "_pair_within", lambda *args: per_pair_calls.append(args)
    )
    edit_similar_pairs(
        list(generate_mutated_pairs([400] * 2000, "abc ")), Fraction(85, 100)
    )
    assert len(per_pair_calls) < 100


def test_emits_only_shared_buckets_and_splits_hot_buckets(spark):
    band_hashes = [
        (node // 2 if node < 10 else node, 7 if node % 2 else -node)
        for node in range(2000)
    ]
    rows = [
        (node, 1, np.array(hashes, "<i4").tobytes())
        for node, hashes in enumerate(band_hashes)
    ]
    nodes_df = spark.createDataFrame(
        rows, "node long, weight int, signature binary"
    ).repartition(4)
    buckets = find_shared_buckets(nodes_df, 2).collect()
    pairs, sub_buckets = (
        [row.nodes for row in buckets if row.band == band] for band in (0, 1)
    )
    assert sorted(pairs) == [[node, node + 1] for node in range(0, 10, 2)]
    assert sorted(node for sub_bucket in sub_buckets for node in sub_bucket) == list(
        range(1, 2000, 2)
    )
    assert all(
        MIN_BUCKET_SPLIT_SIZE <= len(sub_bucket) < 500 for sub_bucket in sub_buckets
    )


def test_many_near_duplicates_in_split_buckets_match_brute_force(spark):
    shared = generate_text("shared", 20)
    prefixes = [f"{shared} {generate_text(seed, 12)}" for seed in range(2)]
    rows = [
        (n, f"{prefixes[n % 2]} {generate_text(f'own {n}', 2)}") for n in range(200)
    ]
    session = spark.newSession()
    session.conf.set(linking.SLICE_SETTING, 16)
    actual = collect_multiset(
        remove_similar_lines(create_documents_df(session, rows)),
        "doc_id",
        "text",
        "n_removed",
    )
    assert actual == Counter(brute_force_fuzzy_dedup(rows))
    assert sum(n_removed for *_, n_removed in actual.elements()) == 198


def test_reordered_words_are_rejected_without_computing_edit_distance(monkeypatch):
    compared_lines = []

    def fake_within(longer_lines, shorter_lines, max_edits):
        compared_lines.extend(longer_lines)
        return np.zeros(len(longer_lines), bool)

    monkeypatch.setattr(edit_distance, "_within", fake_within)
    lines = [generate_text(n, 40 + n % 60) for n in range(500)]
    pairs = [(line, " ".join(reversed(line.split()))) for line in lines]
    assert not edit_similar_pairs(pairs, Fraction(85, 100)).any()
    assert len(compared_lines) < 25


def test_shifts_and_scattered_substitutions_at_max_edit_distance_are_similar():
    # The lines and their mutations are synthetic.
    rng = random.Random(0)
    for length in range(20, 420, 20):
        line = "".join(rng.sample(list(map(chr, range(999))), length))
        max_edits = length * 3 // 20
        shift, substituted = max_edits // 2, list(line)
        substituted[: 4 * max_edits : 4] = "😀" * max_edits
        shifted = [
            line[max_edits:],
            line[shift:] + "😀" * shift,
            "😀" * shift + line[:-shift],
        ]
        for mutated in ["".join(substituted), *shifted]:
            assert edit_similar_pairs([(line, mutated)], Fraction(85, 100)).all()


def test_lookup_table_hashes_match_computed_hashes():
    text = "".join(random.Random(0).choices(f"{string.printable}\0\x7fé漢😀", k=50_000))
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    code_points_u64 = code_points.astype(np.uint64)
    expected = splitmix64_mix(
        code_points_u64[:-2] << 42 | code_points_u64[1:-1] << 21 | code_points_u64[2:]
    )
    assert (_anchor_hashes(code_points) == expected).all()


def test_repeated_line_signature_is_computed_once_per_task():
    texts = [f"Common line!\n{generate_text(n, 9)}" for n in range(50)]
    batch = pa.record_batch({"id": range(50), "fingerprint": range(50), "text": texts})
    lines = pa.Table.from_batches(fuzzy_lines._sketch_lines([batch[:20], batch[20:]]))
    assert (len(lines), len(lines["signature"].drop_null())) == (100, 51)


def test_keeps_first_occurrence_even_when_read_last(spark):
    line = generate_text("common", 30)
    rows = [
        (n, f"{mutate_words(line, n % 3)}\n{generate_text(n % 7, 9)}")
        for n in reversed(range(60))
    ] * 2
    actual = collect_multiset(
        remove_similar_lines(create_documents_df(spark, rows)),
        "doc_id",
        "text",
        "n_removed",
    )
    assert actual == Counter(brute_force_fuzzy_dedup(rows))


def test_buckets_preserve_large_node_ids_and_weights(spark):
    nodes = [0, 2**16 - 1, 2**16, 2**33, 2**33 + 2**16, 2**62 + 5]
    rows = [(node, 250 + n, bytes(4)) for n, node in enumerate(nodes)]
    nodes_df = spark.createDataFrame(
        rows, "node long, weight int, signature binary"
    ).coalesce(1)
    (bucket,) = find_shared_buckets(nodes_df, 1).collect()
    assert (bucket.nodes, bucket.weights) == (nodes, list(range(250, 256)))


def test_many_shuffle_partitions_do_not_fragment_packed_arrays(spark, monkeypatch):
    session, mapped_dfs = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", 200)
    monkeypatch.setattr(
        "shardtide.llm.packed_buckets.map_batches",
        lambda *args: mapped_dfs.append(map_batches(*args)) or mapped_dfs[-1],
    )
    nodes_df = session.range(2000, numPartitions=4)
    find_shared_buckets(
        nodes_df.selectExpr("id node", "1 weight", "unhex(md5(string(id))) signature"),
        4,
    )
    assert mapped_dfs[0].count() == 16


def test_edges_from_split_buckets_do_not_recompute_all_components(spark, monkeypatch):
    edge_counts = []
    original_fn = linking.connected_components
    monkeypatch.setattr(
        linking,
        "connected_components",
        lambda edges_df: edge_counts.append(edges_df.count()) or original_fn(edges_df),
    )
    prefixes = [
        f"{generate_text('shared', 20)} {generate_text(seed, 12)}" for seed in range(3)
    ]
    rows = [(n, f"{prefixes[n % 3]} {generate_text(f'own {n}', 2)}") for n in range(30)]
    rows += [
        (n, f"{generate_text(n, 12)}\n{mutate_words(generate_text(n, 12), 5)}")
        for n in range(100, 200)
    ]
    session = spark.newSession()
    session.conf.set(linking.SLICE_SETTING, 2)
    actual = collect_multiset(
        remove_similar_lines(create_documents_df(session, rows)),
        "doc_id",
        "text",
        "n_removed",
    )
    assert actual == Counter(brute_force_fuzzy_dedup(rows))
    assert edge_counts[1] < 100 <= edge_counts[0]


def test_small_edits_are_accepted_without_computing_edit_distance(monkeypatch):
    monkeypatch.setattr(
        edit_distance,
        "_within",
        lambda longer_lines, *_: np.zeros(len(longer_lines), bool),
    )
    lines = [generate_text(n, 40 + n % 60) for n in range(500)]
    pairs = [(line, mutate_words(line, 2, 17, 36, mark="é😀")) for line in lines]
    assert edit_similar_pairs(pairs, Fraction(85, 100)).all()


def test_partially_overlapping_lines_are_not_compared_in_full(monkeypatch):
    compared_lines = []
    original_fn = edit_distance._within
    monkeypatch.setattr(
        edit_distance,
        "_within",
        lambda *args: compared_lines.extend(args[0]) or original_fn(*args),
    )
    pairs = [
        tuple(
            f"{generate_text(seed, 30)} {generate_text('shared', 70)} {generate_text(seed, 3)}"
            for seed in (n, n + 200)
        )
        for n in range(200)
    ]
    expected = [100 * levenshtein(a, b) <= 15 * max(len(a), len(b)) for a, b in pairs]
    assert edit_similar_pairs(pairs, Fraction(85, 100)).tolist() == expected
    assert 0 < sum(map(len, compared_lines)) < sum(len(left) for left, _ in pairs) / 2


def test_greedy_check_rejects_pairs_one_edit_over_limit():
    for alphabet in ["ab", "aš \0😀", string.ascii_lowercase]:
        pairs = [
            pair
            for pair in generate_mutated_pairs(range(600), alphabet)
            if pair[0] != pair[1]
        ]
        distances = np.array([levenshtein(*pair) for pair in pairs])
        assert not edit_distance._is_within_greedy_distance(
            *zip(*pairs), distances - 1
        ).any()


def test_recomputes_signature_only_for_earlier_occurrence_and_skips_repeated_rows():
    batches = [
        pa.record_batch({"id": [n], "fingerprint": [0], "text": ["Common line"]})
        for n in (5, 7, 5, 3, 4)
    ]
    lines = pa.Table.from_batches(fuzzy_lines._sketch_lines(batches)).to_pylist()
    has_signature = [(line["id"], line["signature"] is not None) for line in lines]
    assert has_signature == [(5, True), (7, False), (3, True), (4, False)]
