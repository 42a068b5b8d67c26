import pickle
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from fieldlens.models.projection import compute_mds_layout
from fieldlens.models.skip_gram import PAIRS, SkipGram, build_tile, departures
from fieldlens.models.snapshots import CheckpointStore
from fieldlens.models.word_vectors import train_word_vectors
from fieldlens.plans.lyrics import similarity, terms, terms_sql
from fieldlens.runtime import create_local_df
from fieldlens.sources.files import read_text_files
from tests import brute_force
from tests.support import (
    append_rows,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    session_settings,
    measure_shuffle_bytes,
)


def normalize_vectors(vectors):
    return {
        row.term: np.divide(row.vector, np.linalg.norm(row.vector)) for row in vectors
    }


def test_reads_songs_from_text_file_directory(spark, tmp_path):
    (tmp_path / "tracks.txt").write_bytes(
        "Песня 5\r\nраз\r\nдва\r\nПесня 5\r\nтри".encode()
    )
    songs_df = terms.split_into_songs(read_text_files(spark, str(tmp_path)))
    assert collect_sorted_rows(songs_df, "song_no", "text") == [
        (1, "раз\nдва"),
        (2, "три"),
    ]


def load_tokenized_songs(data_dir):
    return [
        text.split()
        for text in run_sql(terms_sql.CLEAN_LYRICS, data_dir)["clean_text"].to_pylist()
    ]


def exact_neighbors(unit_vectors, term):
    cosines = dict(
        zip(
            unit_vectors,
            np.array(list(unit_vectors.values())) @ unit_vectors[term],
            strict=True,
        )
    )
    return sorted(
        set(unit_vectors) - {term},
        key=lambda other: (-round(cosines[other], 12), other),
    )[:5]


@pytest.fixture(scope="module")
def small_vectors(spark, small_dir):
    """Train reference word vectors with a different shuffle partition count than the jobs under test."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": 23}):
        return similarity.lyrics_word_vectors(spark, small_dir).collect()


def test_every_recurring_term_has_a_vector(small_dir, small_vectors):
    counts = Counter(
        word
        for song in load_tokenized_songs(small_dir)
        if len(song) > 1
        for word in song
    )
    assert {row.term: row.n for row in small_vectors} == {
        term: n for term, n in counts.items() if n >= 2
    }
    assert {len(row.vector) for row in small_vectors} == {100}


def test_thesaurus_meets_recall_target_and_adjacent_terms_have_similar_vectors(
    spark, medium_dir
):
    songs = load_tokenized_songs(medium_dir)
    rows = similarity.lyrics_thesaurus(spark, medium_dir).collect()
    unit_vectors = normalize_vectors(rows)
    words = [word for song in songs for word in song]
    counts = Counter(words)
    shuffled_words = np.random.default_rng(0).permutation(words)

    def mean_cosine(pairs, max_count):
        return np.mean(
            [
                unit_vectors[a] @ unit_vectors[b]
                for a, b in pairs
                if a != b and {a, b} <= unit_vectors.keys() and counts[a] <= max_count
            ]
        )

    adjacent_pairs = [pair for song in songs for pair in pairwise(song)]
    for max_count in (3, len(words)):
        assert (
            mean_cosine(adjacent_pairs, max_count)
            > mean_cosine(pairwise(shuffled_words), max_count) + 0.1
        )

    recalls = []
    for row in rows[::7]:
        assert row.cosines == pytest.approx(
            [
                unit_vectors[row.term] @ unit_vectors[other]
                for other in row.similar_terms
            ]
        )
        assert len(set(row.similar_terms) - {row.term}) == 5 and row.cosines == sorted(
            row.cosines, reverse=True
        )
        recalls.append(
            len(set(row.similar_terms) & set(exact_neighbors(unit_vectors, row.term)))
            / 5
        )
    assert np.mean(recalls) > 0.92


def test_rare_terms_are_trained_across_many_blocks(spark, at_scale):
    rng = np.random.default_rng(1)
    songs = [
        [f"{theme}{word}" for word in rng.integers(4, size=12)]
        for theme in ("sea", "sky")
        for _ in range(100)
    ]
    songs += [["sea0", "gull", "sea1"], ["sky2", "kite"], ["lost", "alone"]] * 2
    songs += [["once", "sea0"], ["single"], ["single"], []]
    corpus_df = create_local_df(spark, enumerate(songs), "id int, terms array<string>")
    unit_vectors = normalize_vectors(
        train_word_vectors(corpus_df, block_terms=3).collect()
    )
    assert len(unit_vectors) == 12 and np.isfinite(list(unit_vectors.values())).all()
    assert (
        unit_vectors["gull"] @ unit_vectors["sea3"]
        > unit_vectors["gull"] @ unit_vectors["sky3"]
    )
    assert (
        unit_vectors["kite"] @ unit_vectors["sky3"]
        > unit_vectors["kite"] @ unit_vectors["sea3"]
    )


def test_recomputing_uncached_partitions_yields_same_vectors(spark, monkeypatch):
    songs = np.random.default_rng(4).choice(list("abcdefgh"), (30, 6)).tolist()
    corpus_df = create_local_df(spark, enumerate(songs), "id int, terms array<string>")
    expected = collect_sorted_rows(
        train_word_vectors(corpus_df, epochs=2, block_terms=3)
    )
    monkeypatch.setattr(RDD, "persist", lambda rdd, level: rdd)
    assert (
        collect_sorted_rows(train_word_vectors(corpus_df, epochs=2, block_terms=3))
        == expected
    )


def test_interrupted_training_resumes_to_same_vectors_and_reuses_result(
    spark, store, monkeypatch, caplog
):
    songs = np.random.default_rng(4).choice(list("abcdefgh"), (30, 6)).tolist()

    def run_training(songs, store):
        caplog.clear()
        with caplog.at_level("INFO", "fieldlens"):
            corpus_df = create_local_df(
                spark, enumerate(songs), "id int, terms array<string>"
            )
            vectors = collect_sorted_rows(
                train_word_vectors(corpus_df, epochs=4, block_terms=3, store=store)
            )
        return [
            record.args[0]
            for record in caplog.records
            if record.msg.startswith("finished round")
        ], vectors

    logged_rounds, expected = run_training(songs, None)
    with monkeypatch.context() as patch, pytest.raises(AttributeError, match="finish"):
        patch.delattr(CheckpointStore, "finish")
        run_training(songs, store)
    assert logged_rounds == [10, 12]
    assert run_training(songs, store) == ([12], expected)
    assert run_training(songs[::-1], store) == ([], expected)
    assert run_training([["other"]], store) == ([], [])


def test_checkpoints_survive_failed_write_and_are_isolated_by_run(spark, store):
    checkpoints = CheckpointStore(store, {"corpus": "1"})
    for steps in (1, 2):
        checkpoints.keep(steps, spark.range(steps))
    with pytest.raises(Exception, match="disk full"):
        checkpoints.keep(3, spark.range(1).where("raise_error('disk full') IS NULL"))
    steps, state_df = checkpoints.latest()
    assert steps == state_df.count() == 2 and checkpoints.result() is None
    assert CheckpointStore(store, {"corpus": "2"}).latest() == (0, None)


def test_each_tile_trains_once_per_epoch_and_shuffles_only_referenced_rows(monkeypatch):
    n_blocks = 7
    epochs = 3
    rng = np.random.default_rng(3)
    train_counts = Counter()
    model = SkipGram(n_blocks, 1000, 4, 1)
    tiles = {}
    diagonals_by_key = {key: set() for key in range(140)}
    for term, context in {
        (int(rng.integers(140)), int(rng.zipf(1.3)) % 140) for _ in range(400)
    }:
        tiles.setdefault((term % n_blocks, (context - term) % n_blocks), []).append(
            (term, context)
        )
        diagonals_by_key[context].add((context - term) % n_blocks)

    def fake_descend(_, pairs, terms, contexts, rng):
        assert set(contexts["key"]) == {context for _, context in pairs} and set(
            terms["key"]
        ) >= set(dict(pairs))
        train_counts.update(pairs)

    def build_block_vocab(block):
        return pa.Table.from_pylist(
            [
                {"key": k, "n": 2, "diagonals": [*diagonals_by_key[k]]}
                for k in range(block, 140, 7)
            ]
        )

    monkeypatch.setattr(SkipGram, "_descend", fake_descend)
    items = [
        item
        for block in range(n_blocks)
        for item in model.start(block, build_block_vocab(block))
    ]
    for round_index in range(epochs * n_blocks):
        active_tiles = {
            partition_id: pairs
            for (partition_id, diagonal), pairs in tiles.items()
            if diagonal == round_index % n_blocks
        }
        inputs = [
            *items,
            *departures(items),
            *(
                (partition_id, (PAIRS, pairs))
                for partition_id, pairs in active_tiles.items()
            ),
        ]
        outputs = (
            model.train(
                round_index,
                partition_id,
                [item for item in inputs if item[0] == partition_id],
            )
            for partition_id in range(n_blocks)
        )
        items = [item for output in outputs for item in output]
        shuffled_keys = sorted(
            key for _, (_, (_, rows)) in departures(items) for key in rows["key"]
        )
        assert shuffled_keys == sorted(
            {context for pairs in active_tiles.values() for _, context in pairs}
        )
    assert train_counts == {pair: epochs for pairs in tiles.values() for pair in pairs}


def test_tile_training_memory_per_pair_is_bounded():
    model = SkipGram(1, 10**6, 4, 1)
    keys = np.arange(700)
    items = list(
        model.start(0, pa.table({"key": keys, "n": keys + 2, "diagonals": [[0]] * 700}))
    )
    tile = build_tile(*np.divmod(np.arange(700**2), 700), np.ones(700**2, np.float32))
    tracemalloc.start()
    try:
        *_, (_, (_, terms)) = model.train(
            0, 0, [*items, *departures(items), (0, (PAIRS, tile))]
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        terms["squares"].all()
        and peak_bytes + sum(part.nbytes for part in tile) < 20 * 700**2
    )


def test_similar_words_returns_exact_neighbors_for_probes(
    spark, small_dir, small_vectors
):
    songs = load_tokenized_songs(small_dir)
    unit_vectors = normalize_vectors(small_vectors)
    counts = Counter(word for song in songs for word in song)
    top_terms = sorted(counts, key=lambda term: (-counts[term], term))[:10]
    result_pdf = (
        similarity.lyrics_similar_words(spark, small_dir, probes=["no such word"])
        .toPandas()
        .sort_values("rank")
    )
    assert (
        list(result_pdf[result_pdf["rank"] == 0].probe) == ["no such word"]
        and result_pdf.probe.nunique() == 11
    )

    def mean_cooccurrence_rate(probe, terms):
        return np.mean(
            [
                np.mean([probe in song for song in song_term_sets if term in song])
                for term in terms
            ]
        )

    song_term_sets, lifts = list(map(set, songs)), []
    for probe in top_terms:
        neighbors_pdf = result_pdf[result_pdf.probe == probe]
        assert list(neighbors_pdf.neighbor) == exact_neighbors(unit_vectors, probe)
        for row in neighbors_pdf.itertuples():
            left, right = (
                vector / np.linalg.norm(vector)
                for vector in (row.probe_vector, row.neighbor_vector)
            )
            assert row.cosine == pytest.approx(left @ right, abs=1e-6)
        lifts.append(
            mean_cooccurrence_rate(probe, neighbors_pdf.neighbor)
            - mean_cooccurrence_rate(probe, unit_vectors)
        )
    assert np.mean(lifts) > 0


def test_lyrics_analysis_end_to_end(spark, small_dir, small_vectors, store):
    expected = run_sql(terms_sql.TOP_TERMS, small_dir).select(["term", "rank", "score"])
    known_term = expected["term"][0].as_py()
    result_df = similarity.analyse_lyrics(
        spark, small_dir, store.root, probes=[known_term, "no such word"]
    )
    assert_same_rows(result_df.where("rank <= 10").drop("similar_terms"), expected)
    rows = result_df.collect()
    assert len(rows) == store.read("term_scores").count() == 50
    unit_vectors = normalize_vectors(small_vectors)
    assert all(
        row.similar_terms == exact_neighbors(unit_vectors, row.term) for row in rows
    )
    assert Counter(
        collect_sorted_rows(store.read("probe_words"), "term", "has_vector")
    ) == {
        (known_term, True): 5,
        ("no such word", False): 1,
    }
    assert (
        store.read("word_counts").count()
        == store.read("corpus_statistics").first().n_songs
    )
    assert store.read("word_map").count() == 15
    assert_same_rows(
        similarity.lyrics_word_map(spark, small_dir), store.read("word_map")
    )
    assert collect_sorted_rows(
        similarity.lyrics_word_vectors(spark, small_dir, store.root)
    ) == sorted(map(tuple, small_vectors))

    word_map_pdf = store.read("word_map").toPandas()
    point_sets = (
        word_map_pdf[["x", "y"]].to_numpy(),
        np.array([unit_vectors[term] for term in word_map_pdf.term]),
    )
    map_distances, vector_distances = (
        brute_force.distances(points, points)[np.triu_indices(15, 1)]
        for points in point_sets
    )
    assert np.corrcoef(map_distances, vector_distances)[0, 1] > 0.6


def test_out_of_vocabulary_term_has_no_similar_terms(spark, awkward_dir):
    similar_terms = dict(
        collect_sorted_rows(
            similarity.analyse_lyrics(spark, awkward_dir), "term", "similar_terms"
        )
    )
    assert similar_terms["сталь"] == [] and len(similar_terms["кот"]) == 5


@pytest.mark.parametrize("count", [1, 2, 9])
def test_mds_layout_preserves_distances_of_coplanar_points(count):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(count, 2)) @ rng.normal(size=(2, 10))
    positions = compute_mds_layout(points)
    np.testing.assert_allclose(
        brute_force.distances(positions, positions),
        brute_force.distances(points, points),
        atol=1e-9,
    )


def test_large_block_is_chunked_and_training_ignores_chunk_order():
    model = SkipGram(1, 10**6, 100, 1)
    keys = np.arange(20_000)
    initial_items = list(
        model.start(
            0, pa.table({"key": keys, "n": keys + 2, "diagonals": [[0]] * len(keys)})
        )
    )
    items = [
        *initial_items,
        *departures(initial_items),
        (0, (PAIRS, build_tile(keys, keys[::-1], np.ones(len(keys), np.float32)))),
    ]
    serialized = list(map(pickle.dumps, items))
    forward_output, reversed_output = (
        [*map(pickle.dumps, model.train(0, 0, map(pickle.loads, chunks)))]
        for chunks in (serialized, serialized[::-1])
    )
    assert max(map(len, [*serialized, *forward_output])) < 1 << 20
    assert forward_output == reversed_output


def test_similar_words_shuffles_only_returned_vectors(
    spark, at_scale, tmp_path, monkeypatch
):
    # Use a synthetic song and synthetic vectors.
    append_rows(tmp_path, "lexicon", [])
    data_dir = append_rows(
        tmp_path, "track_files", [{"file_id": 1, "file_text": "lalala"}]
    )
    vector_expr = (
        "transform(sequence(1, 100), place -> float(sin(hash(id, place)))) AS vector"
    )
    vectors_df = spark.range(10_000).selectExpr("string(id) AS term", vector_expr)
    monkeypatch.setattr(similarity, "_vectors_of", lambda *_: vectors_df)
    result_df = similarity.lyrics_similar_words(spark, data_dir, probes=["7"])
    assert measure_shuffle_bytes(spark, result_df.collect) < 10 * 10_000
    assert collect_sorted_rows(result_df, "probe", "rank") == [
        *(("7", rank) for rank in range(1, 6)),
        ("lalala", 0),
    ]
    assert (
        result_df.where(
            "size(probe_vector) = 100 AND size(neighbor_vector) = 100"
        ).count()
        == 5
    )
