import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from signalmill.llm import bm25, vocabulary
from signalmill.llm.bm25 import Postings, ShardIndex
from signalmill.llm.corpus import get_document_texts
from signalmill.llm.dealing import DOCUMENT_OVERHEAD_BYTES, assign_shards
from signalmill.llm.packing import (
    assemble_sequences,
    pack_documents,
    compute_retrieval_order,
)
from signalmill.llm.ragged import ranges
from signalmill.llm.retrieval import (
    find_top_matches,
    build_index,
    compute_corpus_statistics,
    extract_key_terms,
)
from signalmill.llm.vocabulary import tokenizer_file
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpora import documents, generate_text, create_dirty_documents

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


def assert_valid_packing(chunks, texts, window):
    """Assert that every token is in exactly one chunk and sequences have no gaps. Return the sequence lengths."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(tokens_by_doc[chunk.doc_id])
            and 4 * chunk.length == len(chunk.token_ids) > 0
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    assert tokens_by_doc == {
        i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for i, text in texts.items()
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[
            chunk.sequence_id
        ] and chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())


def test_every_token_is_packed_once_and_only_last_sequence_per_shard_is_short(spark):
    edge_cases = [
        "<|endoftext|>",
        None,
        "",
        " \n",
        generate_text("long", 60_000),
        *["hot copy"] * 100,
    ]
    texts = dict(
        enumerate(
            [*edge_cases, *(generate_text(seed, seed) for seed in range(200))], -3
        )
    )
    docs = create_dirty_documents(spark, texts)
    chunks = pack_documents(docs, TOKENIZER, window=64, shard_bytes=150_000)
    assert sum(
        length < 64 for length in assert_valid_packing(chunks.collect(), texts, 64)
    ) in (3, 4)
    assert_rows(
        pack_documents(docs.repartition(5), TOKENIZER, window=64, shard_bytes=150_000),
        chunks,
    )


def test_same_topic_documents_share_sequences(spark):
    topics = ["ba be bi bo", "da de di do", "fa fe fi fo", "ga ge gi go", "ha he hi ho"]
    docs = documents(
        spark,
        [
            (i, f"the {generate_text(i, 20, topics[i % 5])} and so on")
            for i in range(200)
        ],
    )
    sequences = assemble_sequences(
        pack_documents(docs, TOKENIZER, window=256), window=256
    ).collect()
    assert (
        np.mean(
            [
                len({doc_id % 5 for doc_id in sequence.doc_ids}) == 1
                for sequence in sequences
            ]
        )
        > 0.8
    )


def test_related_documents_are_colocated_with_many_shards(spark):
    docs = documents(
        spark,
        [
            (i, f"{generate_text(i, 8)} name{i // 2} and name{i // 2} own{i} own{i}")
            for i in range(600)
        ],
    )
    chunks = pack_documents(docs, TOKENIZER, window=4096, shard_bytes=10_000).collect()
    sequence_by_doc = {chunk.doc_id: chunk.sequence_id for chunk in chunks}
    assert len(set(sequence_by_doc.values())) > 15
    assert (
        np.mean(
            [sequence_by_doc[i] == sequence_by_doc[i + 1] for i in range(0, 600, 2)]
        )
        > 0.9
    )


def test_top_matches_are_colocated_when_highest_weighted_terms_differ(spark):
    def build_text(i):
        return " ".join(
            [*[f"lead{i % 100}"] * 4, *(f"pair{i // 2}x{j}" for j in range(6))]
        )

    docs = documents(spark, [(i, build_text(i)) for i in range(200)])
    chunks = pack_documents(docs, TOKENIZER, window=4096, shard_bytes=8000).collect()
    sequence_by_doc = {chunk.doc_id: chunk.sequence_id for chunk in chunks}
    num_shards = len(set(sequence_by_doc.values()))
    assert (
        num_shards > 7
        and sum(sequence_by_doc[i] != sequence_by_doc[i + 1] for i in range(0, 200, 2))
        < num_shards
    )


def test_top_matches_across_shards_match_brute_force(spark):
    texts = {
        i: f"the {generate_text(i, i % 25)}" if i % 9 else "the hot copy"
        for i in range(-450, 450)
    } | {450: "", 451: "x"}
    counts_by_doc = {i: Counter(text.split()) for i, text in texts.items()}
    doc_freqs = Counter(
        term for term_counts in counts_by_doc.values() for term in term_counts
    )
    avg_doc_length = np.mean(
        [term_counts.total() for term_counts in counts_by_doc.values()]
    )
    postings = defaultdict(Counter)
    expected = []
    for i, term_counts in counts_by_doc.items():
        for term, term_freq in term_counts.items():
            idf = np.log1p(
                (len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            saturated_tf = (
                term_freq
                * 2.2
                / (
                    term_freq
                    + 1.2 * (0.25 + 0.75 * term_counts.total() / avg_doc_length)
                )
            )
            postings[term][i] = float(np.ceil(idf * saturated_tf * 2**16) / 2**16)
    for i, term_counts in counts_by_doc.items():
        scores = Counter()
        for term in term_counts:
            scores.update(postings[term])
        top_matches = sorted(
            (-score, match_id) for match_id, score in scores.items() if match_id != i
        )[:10]
        expected += [(i, match_id, -score) for score, match_id in top_matches]
    index = build_index(documents(spark, texts.items())).localCheckpoint()
    assert index.count() == 3
    assert sorted(
        map(
            tuple,
            find_top_matches(index, compute_corpus_statistics(index), 10).collect(),
        )
    ) == sorted(expected)


def test_query_block_is_not_replicated_to_every_index_shard(spark):
    index = build_index(
        documents(spark, [(i, f"name{i // 2}") for i in range(60)])
    ).localCheckpoint()
    matches = find_top_matches(index, compute_corpus_statistics(index), 10)
    assert re.search(
        r"CartesianProduct\nJoin type: \w+\nJoin condition: (?!None)",
        get_physical_plan(matches),
    )
    assert_rows(matches.select("doc_id", "match"), [(i, i ^ 1) for i in range(60)])


def test_postings_use_three_bytes_without_clipping_high_term_frequencies(spark):
    term_freqs = np.array([1, 254, 255, 256, 70_000])
    index = build_index(
        documents(spark, enumerate("echo " * n for n in term_freqs.tolist()))
    ).localCheckpoint()
    assert sum(
        len(row.docs) + len(row.frequencies) for row in index.collect()
    ) == 3 * len(term_freqs)
    saturated_tf = (
        term_freqs
        * 2.2
        / (term_freqs + 1.2 * (0.25 + 0.75 * term_freqs / term_freqs.mean()))
    )
    scores = (np.ceil(np.log1p(0.5 / 5.5) * saturated_tf * 2**16) / 2**16).tolist()
    expected = [
        (i, match_id, scores[match_id])
        for i in range(5)
        for match_id in range(5)
        if match_id != i
    ]
    assert_rows(find_top_matches(index, compute_corpus_statistics(index), 10), expected)


def test_shards_are_balanced_despite_skew_from_duplicate_and_empty_texts(spark):
    texts = [("hot cöpy", "", generate_text(i, 5))[i % 3] for i in range(6000)]
    docs = documents(spark, enumerate(texts))
    total_bytes = sum(len(text.encode()) + DOCUMENT_OVERHEAD_BYTES for text in texts)
    assert [
        assign_shards(docs, shard_bytes)[1]
        for shard_bytes in (total_bytes, total_bytes - 1)
    ] == [1, 2]
    sharded_docs, num_shards, _ = assign_shards(docs, total_bytes // 12 + 1)
    counts = dict(sharded_docs.groupBy("shard").count().collect())
    assert sorted(counts) == list(range(num_shards)) and num_shards == 12
    assert 400 < min(counts.values()) and max(counts.values()) < 600


def test_sharded_texts_pass_through_python_workers_once(spark):
    chunks = pack_documents(
        documents(spark, [(i, generate_text(i, 8)) for i in range(60)]),
        TOKENIZER,
        shard_bytes=5000,
    )
    assert re.findall(r"(?m)^\(\d+\) (\w+InArrow)", get_physical_plan(chunks)) == [
        "FlatMapCoGroupsInArrow"
    ]


def test_every_shard_has_global_document_frequencies_for_its_terms(spark):
    texts = [
        "",
        *(
            f"{generate_text(i, i % 12)} own{i} pair{i // 2} far{i % 70}"
            for i in range(150)
        ),
    ]
    sharded_docs, num_shards, (_, broadcast_freqs, unlisted_freqs) = assign_shards(
        documents(spark, enumerate(texts)), 10_000
    )
    rows = sorted(sharded_docs.join(unlisted_freqs, ["doc_id", "shard"]).collect())
    corpus_postings = Postings.of(pa.array(texts))
    assert (
        num_shards > 3
        and len(rows) == len(texts)
        and 0 < len(broadcast_freqs.value.terms) < len(corpus_postings.terms)
    )
    for shard in range(num_shards):
        shard_postings = Postings.of(
            pa.array([row.text for row in rows if row.shard == shard])
        )
        doc_freqs = broadcast_freqs.value.having_of(
            shard_postings,
            pa.array([row.unlisted for row in rows if row.shard == shard]),
        )
        assert (
            doc_freqs.tolist()
            == corpus_postings.sizes[
                np.searchsorted(corpus_postings.terms, shard_postings.terms)
            ].tolist()
        )


def test_packs_documents_that_each_fill_an_index_shard(spark):
    texts = {0: generate_text(0, 400), 1: "", 2: generate_text(2, 400)}
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(list(texts.items()), 3),
        "doc_id LONG, text STRING",
    )
    assert_valid_packing(
        pack_documents(docs, TOKENIZER, window=64, shard_bytes=200).collect(), texts, 64
    )


@pytest.mark.parametrize(
    "texts",
    [
        ["", ""],
        [" \n", "...", "a"],
        ["It's A-b_c, it's", "", "x2.5,y\0z é.É\xa0 日本\u3000 語", "end", "Start's"],
        [f"{generate_text(i, i % 9)} o'n{i}" for i in range(70_000)],
    ],
    ids=["no text", "hardly a term", "several terms in a word", "cells beyond 32 bits"],
)
def test_pretokenized_and_raw_texts_produce_same_postings(texts):
    actual = Postings.of_pieces(*vocabulary.CutTexts.of(pa.array(texts)))
    expected = Postings.of(pa.array(texts))
    assert [values.tolist() for values in actual] == [
        values.tolist() for values in expected
    ]


def test_batched_key_term_selection_matches_per_document_top_k():
    samples = np.random.default_rng(1).random((300, 600))
    texts = [
        " ".join(f"w{int(50_000**sample)}" for sample in doc_samples[: 2 * i])
        for i, doc_samples in enumerate(samples)
    ]
    postings = Postings.of(
        pa.array([*texts, *[" ".join(f"tie{i}" for i in range(90))] * 2, "alone"])
    )
    stats = bm25.CorpusStatistics(len(postings.lengths), int(postings.lengths.sum()))
    terms = np.arange(len(postings.terms)).repeat(postings.sizes)
    weights = stats.weights(postings, postings.sizes)
    key_terms, offsets = bm25.select_key_terms(postings, postings.sizes, stats)
    for doc_index, doc_key_terms in enumerate(np.split(key_terms, offsets[1:-1])):
        mask = (postings.docs == doc_index) & (postings.sizes[terms] > 1)
        assert (
            doc_key_terms.tolist()
            == terms[mask][bm25.top_k_indices(weights[mask], bm25.KEY_TERMS)].tolist()
        )


def neighbours_of_first(spark, shard_texts, elsewhere=()):
    shard_postings = Postings.of(pa.array(shard_texts))
    corpus_postings = Postings.of(pa.array([*shard_texts, *elsewhere]))
    stats = compute_corpus_statistics(
        build_index(documents(spark, enumerate([*shard_texts, *elsewhere])))
    )
    index = ShardIndex(
        shard_postings,
        corpus_postings.sizes[
            np.searchsorted(corpus_postings.terms, shard_postings.terms)
        ],
        stats,
    )
    return list(index.take_neighbours(index.take_first()))


def test_index_ranks_rare_terms_and_short_documents_first(spark):
    texts = [
        "Rare, common",
        "none",
        "common x",
        "rare y z w v",
        "rare u",
        "common t",
        "rare common",
    ]
    assert neighbours_of_first(spark, [*texts, "common s"]) == [6, 4, 2, 5, 7, 3, 1]


def test_idf_is_computed_across_all_shards(spark):
    shard_texts = ["apple pear", "apple x", "pear y", "pear z"]
    assert neighbours_of_first(spark, shard_texts) == [1, 2, 3]
    assert neighbours_of_first(spark, shard_texts, elsewhere=["apple pie"] * 50) == [
        2,
        3,
        1,
    ]


def test_consumed_documents_are_pruned_from_postings_without_changing_order(
    monkeypatch,
):
    scan_counts = []

    def spy_ranges(starts, sizes):
        scan_counts.append(sizes.sum())
        return ranges(starts, sizes)

    monkeypatch.setattr(bm25, "ranges", spy_ranges)
    postings = Postings.of(pa.array([f"common pair{i % 200}" for i in range(400)]))
    index = ShardIndex(postings, postings.sizes, bm25.CorpusStatistics(400, 800))
    assert compute_retrieval_order(index, [1] * 400, 1) == [
        i + offset for i in range(200) for offset in (0, 200)
    ]
    assert sum(scan_counts) < 0.7 * 400**2 and scan_counts[-1] < 5


def test_sorts_hashes_that_differ_only_in_low_bits():
    high, low = np.random.default_rng(1).integers(8, size=(2, 1000), dtype=np.uint64)
    hashes, order = bm25.sort_hashes(high << 61 | low)
    assert order.tolist() == np.lexsort(
        [low, high]
    ).tolist() and hashes.tolist() == sorted(high << 61 | low)


def test_top_k_breaks_ties_by_lowest_index():
    weights = np.random.default_rng(1).integers(5, size=100).astype(float)
    for k in (1, 32, 100, 101):
        assert (
            bm25.top_k_indices(weights, k).tolist()
            == sorted(range(100), key=lambda i: -weights[i])[:k]
        )


def compute_stats_and_rarities(spark, texts):
    index = build_index(
        get_document_texts(documents(spark, enumerate(texts)))
    ).localCheckpoint()
    stats = compute_corpus_statistics(index)
    return stats, [
        np.frombuffer(row.rarities)
        for row in sorted(extract_key_terms(index, stats).collect())
    ]


def test_statistics_count_each_document_once_per_term(spark):
    stats, shared_term_idfs = compute_stats_and_rarities(
        spark, ["a a, A b", "a é", None, ""]
    )
    assert (stats.documents, stats.mean_words, list(map(len, shared_term_idfs))) == (
        4,
        1.5,
        [1, 1, 0, 0],
    )
    idfs = [shared_term_idfs[0][0], *stats.rarity(np.array([1, 0]))]
    assert np.allclose(idfs, np.log1p([2.5 / 2.5, 3.5 / 1.5, 4.5 / 0.5]))


def test_single_document_terms_never_count_as_shared_in_large_vocabulary(
    spark, monkeypatch
):
    monkeypatch.setattr(bm25, "BUCKET_WORDS", 200_000)
    texts = [
        " ".join([f"pair{i // 2}", *(f"own{i}x{j}" for j in range(6000))])
        for i in range(200)
    ]
    _, shared_term_idfs = compute_stats_and_rarities(spark, texts)
    assert list(map(len, shared_term_idfs)) == [1] * 200 and np.allclose(
        shared_term_idfs, np.log1p(198.5 / 2.5)
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    for text, expected_ids in (
        ("a b c", [64, 275, 269, 0]),
        ("a b", [64, 275, 0, 9, 9, 9, 9, 9]),
    ):
        chunks = pack_documents(documents(spark, [(1, text)]), TOKENIZER, window=8)
        assert (
            assemble_sequences(chunks, window=8, pad_id=9).first().token_ids
            == np.array(expected_ids, "<u4").tobytes()
        )


def test_empty_input_and_null_text(spark):
    assert_rows(pack_documents(documents(spark, []), TOKENIZER), [])
    assert_rows(
        pack_documents(documents(spark, [(7, None)]), TOKENIZER),
        [(7, 0, 1, 1, 0, 0, bytes(4))],
    )
