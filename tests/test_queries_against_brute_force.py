"""Check iterative, decoding, randomised and approximate named queries against Python reference implementations."""

from collections import Counter

import numpy as np
import pytest

from tallyloom.plans import (
    anagrams,
    articles,
    clustering,
    coding,
    diaries,
    inputs,
    pictures,
    posts,
    questions,
    routes,
)
from tallyloom.plans.articles_sql import TOKEN_RANKING
from tallyloom.plans.diaries_sql import DIARY_SUMMARY
from tallyloom.plans.inputs_sql import ARTICLES, REJECTED_TEXT_RECORDS, VALID_POSTINGS
from tallyloom.plans.pictures_sql import REPACKED_PIXELS
from tallyloom.plans.questions_sql import BEST_SCORES, QUESTION_VECTORS
from tallyloom.vocabulary import LANGUAGES
from tests.support import brute_force, png_files
from tests.support.brute_force import (
    group_by_key,
    kmeans,
    assign_clusters,
    stop_at_tolerance,
    strided_sample,
)
from tests.support.compare import assert_rows, rows


def load_valid_points(dataset, table_name: str = "points") -> dict[int, tuple]:
    query = f"SELECT point_id, x, y, z FROM {table_name} WHERE isfinite(x) AND isfinite(y) AND isfinite(z) ORDER BY 1"
    return {
        point_id: tuple(coordinates) for point_id, *coordinates in dataset.rows(query)
    }


def decode_image_files(dataset) -> dict[int, list[tuple]]:
    files = dataset.rows("SELECT image_id, file_bytes FROM image_files")
    return {image_id: sorted(png_files.decode(data)) for image_id, data in files}


def assert_cost_matches_strided_fit(vectors: list, labels: list[int], k: int) -> None:
    points = np.array(vectors)
    centroids, _, _ = kmeans(points, strided_sample(points, k), stop_at_tolerance(0.01))
    assert set(labels) <= set(range(k))
    expected_cost = brute_force.within_cluster_sse(
        points, assign_clusters(points, centroids)
    )
    assert brute_force.within_cluster_sse(points, np.array(labels)) == pytest.approx(
        expected_cost, rel=0.02
    )


def test_read_pixels(spark, dataset):
    expected = [
        (image_id, *pixel)
        for image_id, pixels in decode_image_files(dataset).items()
        for pixel in pixels
    ]
    assert_rows(inputs.read_pixels(spark, dataset.folder), expected)


def test_input_quarantine(spark, dataset):
    undecodable = [
        ("image_files", image_id)
        for image_id, pixels in decode_image_files(dataset).items()
        if not pixels
    ]
    quarantined = rows(inputs.input_quarantine(spark, dataset.folder))
    assert_rows(
        (row[:2] for row in quarantined),
        dataset.rows(REJECTED_TEXT_RECORDS) + undecodable,
    )
    assert all(reason for _, _, reason in quarantined)


def test_approx_frequent_tokens(spark, dataset):
    n = len(dataset.rows(ARTICLES))
    exact = {token: count for token, count, _ in dataset.rows(TOKEN_RANKING)}
    estimates = dict(rows(articles.approx_frequent_tokens(spark, dataset.folder)))
    assert {
        token for token, count in exact.items() if count >= 0.01 * n
    } <= estimates.keys()
    assert all(
        exact[token] >= 0.005 * n >= abs(exact[token] - count)
        for token, count in estimates.items()
    )


def test_approx_group_median(spark, dataset):
    scores_by_tag = group_by_key(
        dataset.rows(
            f"SELECT tag, best_score FROM ({BEST_SCORES}) WHERE tag IS NOT NULL"
        )
    )
    estimates = rows(questions.approx_group_median(spark, dataset.folder))
    assert {tag: n for tag, n, _ in estimates} == {
        tag: len(scores) for tag, scores in scores_by_tag.items()
    }
    for tag, n, estimate in estimates:
        scores = np.ravel(scores_by_tag[tag])
        assert (
            estimate in scores
            and max((scores < estimate).sum(), (scores > estimate).sum()) <= 0.51 * n
        )


def test_approx_distinct_posts(spark, dataset):
    exact = dataset.rows(
        "SELECT account, count(*), count(DISTINCT post_text) FROM posts GROUP BY 1 ORDER BY 1"
    )
    expected = [
        (account, n, pytest.approx(distinct, rel=0.05, abs=2))
        for account, n, distinct in exact
    ]
    assert rows(posts.approx_distinct_posts(spark, dataset.folder)) == expected


def test_huffman_code_table(spark, dataset):
    texts = [
        text
        for (text,) in dataset.rows(
            "SELECT post_text FROM posts WHERE post_text IS NOT NULL"
        )
    ]
    counts = Counter("".join(texts))
    code = brute_force.huffman(texts)
    expected = [
        (symbol, counts[symbol], bits, len(bits)) for symbol, bits in code.items()
    ]
    assert_rows(coding.huffman_code_table(spark, dataset.folder), expected)


def test_coded_size_report(spark, dataset):
    texts = dict(dataset.rows("SELECT doc_id, coalesce(text, '') FROM documents"))
    code = brute_force.huffman(texts.values())
    bits = {
        doc_id: sum(len(code[symbol]) for symbol in text)
        for doc_id, text in texts.items()
    }
    total_bits = sum(bits.values())
    expected = [
        (i, len(text), bits[i], bits[i] / len(text) if text else None, total_bits)
        for i, text in texts.items()
    ]
    assert_rows(coding.coded_size_report(spark, dataset.folder), expected)


def encode_text(text: str, code: dict[str, str]) -> tuple[int, str]:
    bits = "".join(code[symbol] for symbol in text)
    return (
        len(bits),
        bytes(
            int(bits[i : i + 8].ljust(8, "0"), 2) for i in range(0, len(bits), 8)
        ).hex(),
    )


def test_text_coding_job_and_archive_restore_job(spark, dataset):
    texts = {line_no: text for line_no, _, text in dataset.rows(ARTICLES)}
    code = brute_force.huffman(texts.values())
    expected = [
        (line_no, len(text), *encode_text(text, code))
        for line_no, text in texts.items()
    ]
    assert_rows(coding.text_coding_job(spark, dataset.folder), expected)
    expected_restored = [
        (line_no, n_bits, texts[line_no]) for line_no, _, n_bits, _ in expected
    ]
    assert_rows(coding.archive_restore_job(spark, dataset.folder), expected_restored)


def test_stored_code_job(spark, dataset):
    code = brute_force.huffman(text for _, _, text in dataset.rows(ARTICLES))
    expected = []
    for seq, text in dataset.rows(
        "SELECT seq, post_text FROM posts WHERE post_text IS NOT NULL"
    ):
        unknown_symbol = next((symbol for symbol in text if symbol not in code), None)
        expected.append(
            (
                seq,
                len(text),
                *((None, None) if unknown_symbol else encode_text(text, code)),
                unknown_symbol,
            )
        )
    assert_rows(coding.stored_code_job(spark, dataset.folder), expected)


def test_submultiset_join_and_two_word_anagrams(spark, dataset):
    words = {
        word for (word,) in dataset.rows("SELECT word FROM word_list WHERE word <> ''")
    }
    spellable = brute_force.spellable(
        (title for _, title, _ in dataset.rows(ARTICLES)), words
    )
    words_by_signature = group_by_key(
        ("".join(sorted(word.lower())), word) for word in words
    )
    pairs = [
        (title, first, second)
        for title, first, remainder in spellable
        for (second,) in words_by_signature[remainder]
    ]
    assert pairs
    assert_rows(anagrams.submultiset_join(spark, dataset.folder), spellable)
    assert_rows(anagrams.two_word_anagrams(spark, dataset.folder), pairs)


def test_sample_stratified(spark, dataset):
    sampled = rows(questions.sample_stratified(spark, dataset.folder))
    assert [row[:2] for row in sampled] == [
        (language, draw_no) for language in sorted(LANGUAGES) for draw_no in (1, 2, 3)
    ]
    assert (
        len(
            {(question_id, tag, score) for tag, _, question_id, score in sampled}
            & set(dataset.rows(BEST_SCORES))
        )
        == 45
    )


def test_kmeans_fit_integer(spark, dataset):
    vectors = dataset.rows(
        f"SELECT lang_x, best_score FROM ({QUESTION_VECTORS}) ORDER BY lang_x, question_id"
    )
    seeds = [
        (x, score)
        for x, scores in group_by_key(vectors).items()
        for (score,) in strided_sample(scores, 3)
    ]
    centroids, iterations, converged = kmeans(
        vectors, seeds, lambda shifts, _: shifts.sum() < 20, whole=True
    )
    expected = [
        (cluster_id, *map(int, centroid), iterations, converged)
        for cluster_id, centroid in enumerate(centroids)
    ]
    assert_rows(questions.kmeans_fit_integer(spark, dataset.folder), expected)


def test_question_clustering_job(spark, dataset):
    postings = dataset.rows(f"SELECT * FROM ({VALID_POSTINGS}) ORDER BY line_no DESC")
    first_tags = {
        question_id: tag
        for _, posting_type, question_id, _, _, _, tag in postings
        if posting_type == 1
    }
    scores = group_by_key(
        (parent_id, score)
        for _, posting_type, _, _, parent_id, score, _ in postings
        if posting_type == 2
    )
    best_scores = [
        (tag, max(0, *max(scores[question_id])))
        for question_id, tag in first_tags.items()
        if question_id in scores
    ]
    vectors = [
        (LANGUAGES.index(tag) * 50_000, score)
        for tag, score in best_scores
        if tag in LANGUAGES
    ]

    clusters = rows(questions.question_clustering_job(spark, dataset.folder))
    seeds = [row[1:3] for row in clusters]
    assert [x for x, _ in seeds] == [
        cluster_id // 3 * 50_000 for cluster_id in range(45)
    ]
    assert Counter(seeds) <= Counter(vectors)
    assert_rows(
        clusters, brute_force.question_clusters(vectors, seeds, 50_000, LANGUAGES)
    )


def test_question_clustering_mixed(spark, dataset):
    vectors = dataset.rows(
        f"SELECT lang_x // 5000, best_score FROM ({QUESTION_VECTORS})"
    )
    clusters = rows(questions.question_clustering_mixed(spark, dataset.folder))
    seeds = [row[1:3] for row in clusters]
    assert len(seeds) == 45 and Counter(seeds) <= Counter(vectors)
    assert_rows(clusters, brute_force.question_clusters(vectors, seeds, 10, LANGUAGES))


def test_respondent_clusters(spark, dataset):
    labelled = rows(diaries.respondent_clusters(spark, dataset.folder))
    summaries = dataset.rows(
        f"SELECT line_no, primary_needs, work, other FROM ({DIARY_SUMMARY}) ORDER BY 1"
    )
    assert_rows((row[:4] for row in labelled), summaries)
    assert_cost_matches_strided_fit(
        [summary[1:] for summary in summaries], [row[4] for row in labelled], 6
    )


def test_embedding_clusters(spark, dataset):
    valid_filter = (
        "len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64"
    )
    vectors = dict(
        dataset.rows(
            f"SELECT vec_id, embedding FROM embeddings WHERE {valid_filter} ORDER BY 1"
        )
    )
    labelled = dict(rows(clustering.embedding_clusters(spark, dataset.folder)))
    assert list(labelled) == list(vectors)
    assert_cost_matches_strided_fit(list(vectors.values()), list(labelled.values()), 32)


def test_generate_points(spark, dataset):
    generated = np.array(rows(clustering.generate_points(spark, dataset.folder)))
    n = len(dataset.rows("SELECT point_id FROM points"))
    noise = generated[:, 1:] - (generated[:, :1] + [1, 5, 7]) % 32 / 32
    assert generated[:, 0].tolist() == list(range(n))
    assert 0 <= noise.min() and noise.max() < 0.5
    assert noise.mean(axis=0) == pytest.approx(0.25, abs=1 / n**0.5)
    assert (noise < 0.125).mean(axis=0) == pytest.approx(0.25, abs=3 / n**0.5)
    assert np.corrcoef(noise.T) == pytest.approx(np.eye(3), abs=4 / n**0.5)


def test_sample_uniform(spark, dataset):
    points = load_valid_points(dataset)
    sampled = rows(clustering.sample_uniform(spark, dataset.folder))
    assert [row[:2] for row in sampled] == [(False, i) for i in range(45)] + [
        (True, i) for i in range(32)
    ]
    assert len({row[2] for row in sampled[:45]}) == 45
    assert all(points[row[2]] == row[3:] for row in sampled)


def reference_clusters(points: list[tuple], seeds: list[tuple]) -> list[tuple]:
    centroids, iterations, converged = kmeans(points, seeds, stop_at_tolerance(0.01))
    sizes = Counter(assign_clusters(points, centroids).tolist())
    return [
        (cluster_id, *centroid, sizes[cluster_id], iterations, converged)
        for cluster_id, centroid in enumerate(centroids)
    ]


def test_kmeans_fit(spark, dataset):
    points = list(load_valid_points(dataset).values())
    assert_rows(
        clustering.kmeans_fit(spark, dataset.folder),
        reference_clusters(points, strided_sample(points, 32)),
    )


def test_point_clustering_job(spark, dataset):
    points = load_valid_points(dataset)
    clusters = clustering.point_clustering_job(spark, dataset.folder)
    seeds = [
        points[point_id]
        for _, point_id in rows(clusters, "cluster_id", "seed_point_id")
    ]
    assert len(seeds) == 32
    assert_rows(
        clusters.drop("seed_point_id"), reference_clusters(list(points.values()), seeds)
    )


def test_point_labelling_job(spark, dataset):
    train_points = list(load_valid_points(dataset).values())
    new_points = load_valid_points(dataset, "fast_points")
    centroids, _, _ = kmeans(
        train_points, strided_sample(train_points, 32), stop_at_tolerance(0.01)
    )
    distances = brute_force.squared_distances(list(new_points.values()), centroids)
    expected = zip(new_points, distances.argmin(axis=1).tolist(), distances.min(axis=1))
    assert_rows(clustering.point_labelling_job(spark, dataset.folder), expected)


def test_kmeans_from_sample(spark, dataset):
    points = list(load_valid_points(dataset).values())
    clusters = np.array(rows(clustering.kmeans_from_sample(spark, dataset.folder)))
    distances = brute_force.squared_distances(points, clusters[:, 1:4])
    assert (
        clusters[:, 4].tolist()
        == np.bincount(distances.argmin(axis=1), minlength=32).tolist()
    )
    assert clusters[:, 5] == pytest.approx(
        np.bincount(distances.argmin(axis=1), distances.min(axis=1), 32)
    )
    full_fit_centroids, _, _ = kmeans(
        points, strided_sample(points, 32), stop_at_tolerance(0.01)
    )
    assert clusters[:, 5].sum() <= 1.3 * brute_force.total_error(
        points, full_fit_centroids
    )


def test_image_blur_job(spark, dataset):
    expected = []
    for image_id, pixels in decode_image_files(dataset).items():
        pixel_map = {(x, y): channels for x, y, *channels in pixels}
        for x, y in pixel_map:
            window = [
                pixel_map[x + dx, y + dy]
                for dx in range(-3, 4)
                for dy in range(-3, 4)
                if (x + dx, y + dy) in pixel_map
            ]
            expected.append(
                (
                    image_id,
                    x,
                    y,
                    *(sum(channel) // len(window) for channel in zip(*window)),
                )
            )
    assert_rows(pictures.image_blur_job(spark, dataset.folder), expected)


def test_image_palette_job(spark, dataset):
    expected = []
    for image_id, pixels in decode_image_files(dataset).items():
        colours = [pixel[2:5] for pixel in pixels]
        if seeds := brute_force.density_seeds(colours, 32):
            points = np.array(colours) / 256
            centroids, iterations, _ = kmeans(
                points, np.array(seeds) / 256, stop_at_tolerance(0.001)
            )
            quantized = (
                (centroids[assign_clusters(points, centroids)] * 256)
                .astype(int)
                .tolist()
            )
            expected += [
                (image_id, *pixel[:2], *colour, 255, iterations)
                for pixel, colour in zip(pixels, quantized)
            ]
    assert_rows(pictures.image_palette_job(spark, dataset.folder), expected)


def test_quantize_palette(spark, dataset):
    pixels = dataset.rows(f"SELECT image_id, x, y, r, g, b FROM ({REPACKED_PIXELS})")
    points = np.array([pixel[3:] for pixel in pixels]) / 256
    seeds = [
        (r / 4, g / 4, b / 2) for r in range(4) for g in range(4) for b in range(2)
    ]
    centroids, _, _ = kmeans(
        points, seeds, lambda shifts, centroids: False, max_rounds=5
    )
    palette = (centroids * 256).astype(int).tolist()
    labels = assign_clusters(points, centroids).tolist()
    expected = [
        (*pixel[:3], label, *palette[label], 255)
        for pixel, label in zip(pixels, labels)
    ]
    assert_rows(pictures.quantize_palette(spark, dataset.folder), expected)


def test_palette_fit_snr(spark, dataset):
    def fit_palette(image_id: int, points: np.ndarray) -> list[tuple]:
        centroids, iterations, _ = kmeans(
            points,
            strided_sample(points, 32),
            lambda _, c: brute_force.snr(points, c) >= 40,
            50,
        )
        return [
            (image_id, idx, *centroid, iterations, brute_force.snr(points, centroids))
            for idx, centroid in enumerate(centroids)
        ]

    colours_by_image = group_by_key(
        dataset.rows(f"SELECT image_id, r, g, b FROM ({REPACKED_PIXELS}) ORDER BY x, y")
    )
    expected = [
        row
        for image_id, colours in colours_by_image.items()
        for row in fit_palette(image_id, np.array(colours) / 256)
    ]
    assert_rows(pictures.palette_fit_snr(spark, dataset.folder), expected)


@pytest.mark.parametrize("query", [routes.shortest_path, routes.nearest_goal_path])
def test_paths_are_shortest_and_use_valid_edges(spark, dataset, query):
    valid_moves_sql = "FROM moves WHERE dst IS NOT NULL AND tile IN ('o', 'S', 'T')"
    edges = set(
        dataset.rows(f"SELECT src, dst, coalesce(move_label, '?') {valid_moves_sql}")
    )
    starts, goals = (
        {
            dst
            for (dst,) in dataset.rows(
                f"SELECT dst {valid_moves_sql} AND tile = '{tile}'"
            )
        }
        for tile in "ST"
    )
    expected = {
        node: hops
        for node, hops in brute_force.hop_counts(edges, starts).items()
        if node in goals
    }
    if query is routes.nearest_goal_path:
        expected = {
            goal: hops
            for goal, hops in expected.items()
            if hops == min(expected.values())
        }

    paths = rows(query(spark, dataset.folder))
    assert [row[:2] for row in paths] == sorted(expected.items())
    for goal, hops, nodes, moves in paths:
        assert (len(nodes), len(moves), nodes[-1]) == (hops + 1, hops, goal)
        assert nodes[0] in starts and set(zip(nodes, nodes[1:], moves)) <= edges
