"""Corpus operators against brute force, round trips and held-out rows. All texts are made up."""

import json
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import decontamination, line_dedup, near_duplicates, neighbours, packing, quality, toxicity
from cartlens.llm.components import components

DOCS = "doc_id long, text string, label string"
ODD = [(1, None, "x"), (2, "", "x"), (3, "a", None), (3, "a", None), (None, "some words of a text here", "x")]
WORDS = [a + b for a in "ka lo mi ne ru sa ti vo".split() for b in "ba de fi go hu ja ke li".split()]


def prose(random, n):
    return [WORDS[i] for i in random.integers(0, len(WORDS), n)]


def edited(random, words, n):
    words = list(words)
    for i in random.integers(0, len(words), n):
        words[i] = f"new{random.integers(1000)}"
    return words


def test_components(spark):
    random = np.random.default_rng(0)
    links = random.integers(-60, 60, (70, 2)).tolist() + [[i, i + 1] for i in range(100, 130)]
    least = {x: x for link in links for x in link}
    for _ in range(60):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = dict(components(spark.createDataFrame([tuple(x) for x in links], "a long, b long")).collect())
    assert {x: found.get(x, x) for x in least} == least


def test_near_duplicates_match_brute_force(spark):
    random = np.random.default_rng(1)
    texts = []
    for _ in range(12):
        base = prose(random, 120)
        texts += [" ".join(edited(random, base, k)) for k in (0, 0, 1, 3, 5, 8, 12)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2)
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    least = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    for _ in range(20):
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {
        i: (len(s), least[i]) for i, s in enumerate(sets)
    }


def test_one_row_of_each_group_stays(spark):
    random = np.random.default_rng(9)
    one, two, three = (prose(random, 80) for _ in range(3))
    copy = " ".join(one[:-1] + ["other"])
    rows = [(1, " ".join(one), "x"), (5, copy, "x"), (5, " ".join(two), "x"), (None, copy, "x"), (7, "", "x")]
    rows += [(None, " ".join(three), "x"), (None, " ".join(three[:-1]), "x")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows + rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.text in (rows[-1][1], rows[-2][1])) for r in kept) == [(0, True), (1, False), (5, False), (7, False), (7, False)]
    assert {r.text for r in kept if r.doc_id == 5} == {" ".join(two)}


def test_repeated_lines_go_once(spark):
    one, near = "This line is about the harbour and its many boats.", "This line is about the harbor and its many boats!"
    docs = [(1, f"{one}\nOnly here: a first text of some words.", "x"), (2, f"Short\n{near}\nAnother text that nobody else has got.", "x"), (3, one, "x")]
    left = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert left == {1: docs[0][1], 2: "Short\nAnother text that nobody else has got."}


def test_lines_with_up_to_three_edited_words_are_found(spark):
    random = np.random.default_rng(8)
    pairs = []
    for i in range(600):
        line = [f"{a}{b}" for a, b in zip(prose(random, 50), prose(random, 50))][: (8, 10, 20, 50)[i % 4]]
        other = list(line)
        for _ in range(1 + i // 4 % 3):
            at, kind = random.integers(len(other)), random.integers(3)
            other[at : at + (kind != 0)] = prose(random, 1) if kind != 1 else []
        pairs.append((i, " ".join(line), " ".join(other)))
    near = "levenshtein(a, b) <= 0.2 * greatest(length(a), length(b))"
    want = {r.i for r in spark.createDataFrame(pairs, "i long, a string, b string").where(near).collect()}
    docs = [(i, a, "x") for i, a, _ in pairs] + [(1000 + i, b, "x") for i, _, b in pairs]
    left = {r.doc_id for r in line_dedup.dedup_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert len(want) > 400 and {i for i, *_ in pairs if 1000 + i not in left} == want


def test_lines_with_a_common_passage(spark, monkeypatch):
    """Only a few pairs of different lines are compared, and every near copy among them is found."""
    random = np.random.default_rng(12)
    passage = [f"{a}{b}{c}" for a, b, c in zip(prose(random, 16), prose(random, 16), prose(random, 16))]
    own = [[f"{a}{b}" for a, b in zip(prose(random, 14), prose(random, 14))] for _ in range(300)]
    docs = [(i, " ".join(passage + words), "x") for i, words in enumerate(own)]
    docs += [(1000 + i, " ".join(passage + edited(random, words, 1 + i % 3)), "x") for i, words in enumerate(own[:60])]
    docs += [(2000 + i, " ".join(passage + prose(random, 1)), "x") for i in range(60)]
    compared, similar = [], line_dedup._similar
    monkeypatch.setattr(line_dedup, "_similar", lambda pairs, texts: compared.append(pairs.count()) or similar(pairs, texts))
    left = {r.doc_id for r in line_dedup.dedup_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert left == {*range(300), 2000}
    assert sum(compared) < 20 * len(docs)


def test_leaks_within_edit_distance(spark):
    random = np.random.default_rng(2)
    items = [prose(random, n) for n in (12, 20, 35)]
    docs = [(i, " ".join(prose(random, 60)), "x") for i in range(20)]
    for n, item in enumerate(items):
        docs.append((100 + n, " ".join(prose(random, 40) + edited(random, item, n) + prose(random, 40)), "x"))
    table = spark.createDataFrame(docs, DOCS)
    bench = spark.createDataFrame([(n, " ".join(i).upper()) for n, i in enumerate(items)] + [(9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, bench).collect()} == {(100, 0), (101, 1), (102, 2)}
    assert decontamination.without_leaks(table, bench).count() == 20


def test_leaks_match_every_window(spark):
    random = np.random.default_rng(11)
    items = [prose(random, n) for n in (3, 5, 8, 12, 12, 21)]
    docs = []
    for i in range(120):
        item = items[i % 6]
        changed = list(item)
        for _ in range(random.integers(0, len(item) // 4 + 2)):
            at, kind = random.integers(len(changed) + 1), random.integers(3)
            changed[at : at + (kind != 0)] = prose(random, 1) if kind != 1 else []
        docs.append((i, " ".join(prose(random, random.integers(0, 12)) + changed + prose(random, random.integers(0, 12))), "x"))

    def near(words, item):
        n = len(item)
        windows = [words[s : s + n] for s in range(len(words) - n + 1)]
        ids = {w: k for k, w in enumerate({*words, *item})}
        rows = np.array([[ids[w] for w in window] for window in windows]).reshape(-1, n)
        distances = decontamination.edit_distances(rows, np.tile([ids[w] for w in item], (len(rows), 1)))
        return len(rows) and distances.min() <= decontamination.most_edits(n)

    want = {(i, k) for i, text, _ in docs for k, item in enumerate(items) if near(text.split(), item)}
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark.createDataFrame(docs, DOCS), bench).collect()}
    assert found == want and 60 < len(want) < 120
    assert decontamination.find_leaks(spark.createDataFrame([], DOCS), bench).count() == 0


def test_short_items_and_text_without_spaces(spark):
    question = "港口的船今天什么时候离开码头"
    docs = [(1, "Say: blue harbour lights, please", "x"), (2, "blue lights harbour", "x"), (3, f"他问{question}然后走了", "x"), (4, question, "x")]
    table = spark.createDataFrame(docs, DOCS)
    bench = spark.createDataFrame([(1, "Blue harbour lights"), (2, question.replace("今", "明"))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start_word, r.distance) for r in decontamination.find_leaks(table, bench).collect()}
    assert found == {(1, 1, 1, 0), (3, 2, 2, 1), (4, 2, 0, 1)}
    assert {r.doc_id for r in decontamination.without_leaks(table, bench).collect()} == {2}
    twice = spark.createDataFrame([(4, question, "x"), (5, question, "x")], DOCS)
    assert [r.doc_id for r in line_dedup.dedup_lines(twice).collect()] == [4]


def test_packing_is_a_round_trip(spark):
    from tokenizers import Tokenizer

    random = np.random.default_rng(3)
    docs = [(i, " ".join(prose(random, int(n))) + " É's 12", "x") for i, n in enumerate(random.integers(0, 4000, 40))]
    docs += [(90, None, None), (91, "<|endoftext|> a\x1cb", None)]
    tokenizer, want = Tokenizer.from_file(packing.default_tokenizer()), {}
    for i, text, _ in docs:
        want[i] = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
    pieces = packing.pack(spark.createDataFrame(docs, DOCS)).orderBy("doc_id", "start").collect()
    got, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(got.setdefault(p.doc_id, []))
        got[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
    assert got == want
    for parts in sequences.values():
        size = sum(n for _, n in parts)
        assert size & (size - 1) == 0 and size <= packing.SEQUENCE
        assert [o for o, _ in sorted(parts)] == [sum(n for o, n in parts if o < at) for at, _ in sorted(parts)]


def test_packing_keeps_case_if_the_tokenizer_does(spark, tmp_path):
    from tokenizers import Tokenizer

    definition = json.loads(Path(packing.default_tokenizer()).read_text(encoding="utf-8"))
    definition["normalizer"] = None
    cased = tmp_path / "cased.json"
    cased.write_text(json.dumps(definition), encoding="utf-8")
    text = "The HARBOUR, the harbour and The Harbour!"
    want = Tokenizer.from_file(str(cased)).encode(text, add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
    pieces = packing.pack(spark.createDataFrame([(1, text, "x")], DOCS), str(cased)).orderBy("start").collect()
    assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == want


def test_spellings_of_a_word_are_encoded_once(monkeypatch):
    from tokenizers import Tokenizer

    definition = Path(packing.default_tokenizer()).read_text(encoding="utf-8")
    tokenizer, encoder, asked = Tokenizer.from_str(definition), packing.WordEncoder(definition), []
    apart = encoder._encode_apart
    monkeypatch.setattr(encoder, "_encode_apart", lambda words, by: asked.extend(words) or apart(words, by))
    texts = ["harbour école", "Harbour, (HARBOUR) École. HARBOUR! harbour...", "École! it's e\u0301cole =\u0338 a\x85b\x1cc ΣΑΣ İ"]
    for text in texts:
        (ids,) = encoder([text.encode()])
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert asked.count("harbour") == asked.count("école") == 1
    assert not {"harbour,", "harbour!", "école."} & set(asked)


def test_toxicity_on_held_out_texts(spark):
    random = np.random.default_rng(4)
    rows = []
    for i in range(600):
        words, toxic = prose(random, 60), int(i % 5 == 0)
        for at in random.integers(0, 60, 3) if toxic else ():
            words[at] = "grobian" + words[at]
        rows.append((i, " ".join(words), toxic, zlib.crc32(str(i).encode()) % 2))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, half int")
    model = toxicity.fit(labelled.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(labelled.where("doc_id >= 400"), model).collect()}
    assert np.mean([(scores[i] >= 0.7) == bool(t) for i, _, t, _ in rows[400:]]) > 0.97
    assert toxicity.fit(labelled.where("toxic = 0")).probability([], 0) < 0.1


def test_maximal_passages_match_definition():
    random = np.random.default_rng(5)
    for _ in range(300):
        scores = random.integers(-4, 4, random.integers(1, 14)).astype(float) + 0.25

        def split(a, b):
            spans = [(scores[i:j].sum(), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            if not spans or max(spans)[0] <= 0:
                return []
            total, _, i, j = max(spans)
            return [*split(a, i), (i, j, total), *split(j, b)]

        assert toxicity.Passages.maximal(scores) == split(0, len(scores))


def test_resampling_keeps_texts_like_good_ones(spark):
    random = np.random.default_rng(6)
    docs = [(i, ("### " if i % 4 == 0 else " ").join(prose(random, 80)), "x") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.resample(spark.createDataFrame(docs, DOCS), labels).collect()}
    assert len([i for i in kept if i % 4 == 0]) <= 2 and len(kept) >= 290


@pytest.mark.parametrize("scale", [1, 1e6, 1e-6, "some"])
def test_nearest_vectors_recall(spark, scale):
    random = np.random.default_rng(7)
    points = random.standard_normal((40, 16))[random.integers(0, 40, 3000)] + 0.5 * random.standard_normal((3000, 16))
    # Some vectors a million times as long as the others, or all of another length.
    points *= np.where(np.arange(3000) % 600 == 7, 1e6, 1)[:, None] if scale == "some" else scale
    points = points.astype(np.float32).astype(float)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0, 10)
    near = {}
    for r in found.collect():
        near.setdefault(r.query_id, set()).add(r.vec_id)
    exact = {q: set(np.argsort(-np.where(np.arange(3000) == q, -np.inf, points @ points[q]))[:10]) for q in near}
    assert len(near) == 30 and np.mean([len(near[q] & exact[q]) / 10 for q in near]) >= 0.9


def test_nearest_vectors_without_structure_and_with_copies(spark):
    random = np.random.default_rng(8)
    points = random.integers(-9, 10, (4000, 48)) * np.where(np.arange(4000) % 50 == 3, 3, 1)[:, None]
    points[1000:1300] = points[1000]
    rows = [(i, p.tolist()) for i, p in enumerate(points.astype(float))]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 20)
    near = {}
    for r in found.collect():
        near.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for q in range(0, 4000, 20):
        scores = points @ points[q]
        best = [int(i) for i in np.argsort(-scores, kind="stable") if i != q][:20]
        assert [near[q][i] for i in range(1, 21)] == [(i, scores[i]) for i in best]


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    assert packing.pack(docs).where("start = 0").count() == len(rows)
    assert near_duplicates.near_duplicates(docs).count() == len(rows)
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(rows))
    for kept in (line_dedup.dedup_lines(docs), quality.resample(docs, labels)):
        assert kept.count() == len(rows)


def test_extra_columns_keep_their_values(spark):
    extra = ["_positions", "_document", "_id", "_digest", "log_weight", "document", "positions", "hash"]
    docs = spark.createDataFrame([(1, "one line of six words here\nshort"), (2, "one line of six words here"), (3, None)], "doc_id long, text string")
    docs = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in extra})
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    for kept, ids in (
        (line_dedup.dedup_lines(docs), {1, 3}), (near_duplicates.drop_near_duplicates(docs), {1, 2, 3}),
        (quality.resample(docs, labels), None), (decontamination.without_leaks(docs, spark.createDataFrame([(1, "six words here short")], "item_id long, text string")), {2, 3}),
    ):
        rows = kept.collect()
        assert kept.columns == docs.columns and (ids is None or {r.doc_id for r in rows} == ids)
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in extra)
