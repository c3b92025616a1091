"""Small test corpora and a reference union-find. All texts, including the credentials, are synthetic."""

import random
from collections.abc import Hashable, Iterable

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

COLLIDING_COLUMN_NAMES = """
    _lookup_key above block cell component_id copies count epoch features fingerprint ids label lang_pred language
    length node part place position row row_key score secrets shard size slot start target topic vector weight words
""".split()

SYLLABLES = {
    "en": "th er on an re ing ed wh".split(),
    "de": "sch ein ung keit ch pf tz ü".split(),
}


def generate_text(n_words: int, seed: int, language: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, text and len(text) or None


EDGE_CASE_ROWS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\x0b\x0c "),
    make_document(4, "12 + 30 = 42 😀", None, None),
    make_document(5, "Ünï CODE é İß 漢字\x00 don't <|endoftext|>", None, "books"),
    make_document(6, generate_text(30_000, 6), "en", "books"),
    make_document(7, "x" * 20_000, None),
    *[make_document(8, generate_text(60, 8))] * 3,
    make_document(9, generate_text(60, 8), "en", None),
    make_document(None, generate_text(40, 10)),
    make_document(-(2**63), generate_text(80, 11, "de"), "de", None),
    make_document(
        2**63 - 1,
        generate_text(50, 12, "de")
        + ' token = "Zq8/Lm2+Xv7_Kd41" '
        + generate_text(9, 13, "de"),
        "de",
        "ｚ",
    ),
    make_document(10, generate_text(200, 14, "de"), "de", "😀"),
]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
