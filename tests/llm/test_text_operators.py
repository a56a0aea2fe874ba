"""The text operators on small tables made up for the tests, odd rows included."""

import html
import re
from collections import Counter

import numpy as np
import pytest

from chunkclust.llm import (crf, fingerprints, html_text, language_id, licenses, line_dedup, mixing, packing, personal_data, quality,
                            shingle_join)

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "two words"), (5, "long " * 30_000)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n):
    """Distinct made-up words."""
    return [f"w{(seed * 7919 + i * 104729) % 999983}" for i in range(n)]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def similar(a, b, percent):
    common = len(a & b)
    return 100 * common >= percent * (len(a) + len(b) - common)


@pytest.fixture(scope="module")
def copies():
    rows = [(i, " ".join(prose(i, 60))) for i in range(20)]
    for i in range(20, 60):  # edited copies of the first document, each with another word replaced
        edited = prose(0, 60)
        edited[i % 60] = f"edit{i}"
        rows.append((i, " ".join(edited)))
    return rows + [(60, rows[3][1].upper()), (61, " ".join(prose(5, 60)[:57]))]


def test_shingle_join_equals_all_pairs(spark, copies):
    rows = copies + [(70, None), (71, ""), (72, "a b"), (73, "A  b")]
    sets = {}
    for i, text in rows:
        w = [x.lower() for x in words_of(text)]
        sets[i] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and similar(sets[i], sets[j], 85):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: r for r in shingle_join.similar_documents(frame(spark, rows)).collect()}
    assert {i: r.component_id for i, r in got.items()} == root
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    others = {frozenset(s) for s in sets.values() if s}
    assert {i: r.n_links for i, r in got.items()} == {i: sum(similar(s, o, 85) for o in others if o != s) if s else 0 for i, s in sets.items()}


def test_links_are_counted_across_blocks(spark):
    rows = []
    for i in range(400):  # similar to each other, each with another word replaced
        edited = prose(0, 150)
        edited[i % 150] = f"edit{i}"
        rows.append((i, " ".join(edited)))
    assert {r.n_links for r in shingle_join.similar_documents(frame(spark, rows)).collect()} == {399}


def test_line_dedup_equals_all_pairs(spark, copies):
    rows = [(i, f"{a}\n\nshared line of seven words stands here\n{b}") for (i, a), (_, b) in zip(copies, copies[7:])]
    seen, want = [], {}
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            w = words_of(line)
            tokens = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))}
            if not w or not any(similar(tokens, s, 80) for s in seen):
                kept.append(line)
            if w:
                seen.append(tokens)
        want[i] = "\n".join(kept)
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(frame(spark, rows)).collect()} == want


def test_odd_rows_and_empty_tables(spark):
    odd, none = frame(spark, ODD), frame(spark, [])
    for run in (shingle_join.similar_documents, line_dedup.dedup_lines, lambda d: fingerprints.edited_fingerprints(d, 4),
                lambda d: personal_data.find_personal_data(d, personal_data.train_tagger()), lambda d: quality.score_quality(d, {}),
                lambda d: language_id.identify(d, language_id.train(d.selectExpr("doc_id", "text", "'en' lang")))):
        assert run(odd).count() == len(ODD)
        assert run(none).count() == 0
    assert licenses.scan_licenses(odd).count() == licenses.scan_licenses(none).count() == 0


def test_fingerprints_follow_the_next_document(spark):
    rows = [(i, " ".join(prose(i % 7, 40 + i))) for i in range(30)]
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(frame(spark, rows), 4).collect()}
    import hashlib
    for (i, text), (_, after) in zip(rows[::-1], rows[::-1][1:] + rows[::-1][:1]):
        assert got[i].edited_sha256 == hashlib.sha256(fingerprints.edit_with_next(text, after).encode()).hexdigest()
    pairs = fingerprints.near_duplicates(frame(spark, [*rows, (99, rows[0][1])])).where("doc_id = 99").collect()
    assert [(p.like, p.similarity) for p in pairs] == [(0, 1.0)]


def test_patterns_and_tagger():
    # Made-up personal data.
    text = "mail a.b@c-d.example.org 10.0.0.1 300.1.1.1 card 4111 1111 1111 1111 +1 (212) 555-0147"
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "a.b@c-d.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0147")]
    model = personal_data.train_tagger()
    found = personal_data.tagged_spans(model, ["ring (017) 555-7713 today", "order 9988776655 of 2021-02-03", "plain words only"])
    assert [[k for k, *_ in f] for f in found] == [["phone"], [], []]


def test_tagger_reads_every_word():
    # A made-up address without any digit or at sign, far from the start of the text.
    text = " ".join(prose(3, 50)).translate({ord(c): "k" for c in "0123456789"}) + " write to jane at example dot com for help"
    [found] = personal_data.tagged_spans(personal_data.train_tagger(), [text])
    assert [(k, text[a:b]) for k, a, b in found] == [("email", "jane at example dot com")]


def test_best_path_of_long_and_short_texts():
    model = crf.ChainCRF(["", "a", "b"])
    rng = np.random.default_rng(2)
    model.transitions = rng.normal(0, 1, (3, 3))
    off = np.array([0, 0, 1, 33, 65, 300])
    emissions = rng.normal(0, 1, (300, 3))
    want = []
    for a, b in zip(off, off[1:]):
        best, back = np.zeros(3), []
        for t in range(a, b):
            steps = best[:, None] + model.transitions * (t > a)
            back.append(steps.argmax(axis=0))
            best = steps.max(axis=0) + emissions[t]
        label, path = best.argmax(), []
        for step in back[::-1]:
            path.append(int(label))
            label = step[label]
        want += path[::-1]
    assert model.viterbi(emissions, off).tolist() == want


def test_packing_keeps_every_word(spark):
    sizes = [(i, (i * 37) % 900) for i in range(500)] + [(900, 20_000), (901, None)]
    rows = packing.pack_documents(frame(spark, sizes, "doc_id long, size long")).collect()
    total = Counter()
    for r in rows:
        total[r.doc_id] += r.n_words
    assert dict(total) == {i: n or 0 for i, n in sizes}
    places = sorted((r.sequence, r.offset, r.n_words, r.length) for r in rows if r.sequence is not None)
    for (s, o, n, length), after in zip(places, places[1:] + [(None, 0, 0, 0)]):
        assert o + n <= length and (after[0] != s or after[1] == o + n)


def test_mix_meets_its_targets(spark):
    rows = [(i, "abc"[i % 10 // 4] if i % 50 else None, 1 + i % 13) for i in range(4000)]
    mix = mixing.plan_mix(frame(spark, rows, "doc_id long, source string, size long")).collect()
    assert len(mix) == len(rows)
    taken, target = Counter(), {}
    for r in mix:
        assert len(r.placements) <= 2
        taken[r.source] += len(r.placements) * r["size"]
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(s for *_, s in rows)) < 1
    assert all(abs(taken[s] - t) <= 13 for s, t in target.items())


def test_quality_counts(spark):
    text = "a b c d e f g h\nx #1\na b c d e f g h\nx #1"
    m = quality.measure(__import__("pyarrow").array([text]), [])
    assert [int(m[k][0]) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines")] == [20, 22, 2, 2]
    assert m["n_repeat_words"][0] == 20


def test_language_references_are_exact_for_rare_languages(spark):
    """Common words equal a plain count, also of a language with one text among many, and gibberish in its letters goes."""
    rows = [(i, " ".join(f"{'abcd'[j % 4]}{i % 5}" if j % 2 else f"t{i}x{j}" for j in range(120)), f"l{i % 5}") for i in range(100)]
    rows += [(100, "uno dos tres " * 40 + "solo", "rare"), (101, None, "rare"), (102, "no language", None), (103, "", "empty")]
    docs = frame(spark, rows, "doc_id long, text string, lang string")
    found = quality.language_references(docs)
    assert set(found) == {f"l{i}" for i in range(5)} | {"rare", "empty"}
    for lang, reference in found.items():
        count = Counter(w for _, text, of in rows if of == lang for w in words_of(text))
        common = sorted(n for n in count.values() if n >= 0.004 * sum(count.values()))
        assert sorted(reference.counts[:-1]) == common and reference.counts.sum() == sum(count.values())
        assert reference.classes.sum() == sum(len(text or "") for _, text, of in rows if of == lang)
    new = [(1, " ".join(["uno dos tres"] * 9 + prose(1, 3))), (2, " ".join(f"{a}{b}{c}" for a in "unod" for b in "strs" for c in "eioa"))]
    kept = {r.doc_id: (r.base_failed, r.word_distance) for r in quality.score_quality(frame(spark, new), found).collect()}
    assert kept[1][1] < 0.4 < kept[2][1]


def test_wrapper_and_main_text():
    page = ("<html><body><nav><ul><li>Home<li>News</ul></nav><div class='cookie-notice'>We use</div><article><h1>A &amp; B</h1>"
            "<p>One <b>two<br>three<p>Four</article><div id=comments><p>Nice</div><footer>(c)</footer>")
    assert html_text.main_text(page, False, set()) == "A & B\n\nOne two three\n\nFour"
    streams = [html_text.fold_repeats([html_text.Slot(x) for x in s.split()]) for s in ("h p p p f", "h q p f")]
    assert html_text.expression(html_text.align(*streams)) == "h q? p+ f"
    assert html.unescape("&amp;") == "&"


def test_license_with_edits():
    notice = licenses.TEMPLATES["MIT"][1]
    ready = [("MIT", w := licenses.split_words(notice)[0], licenses.signal_words(w, 0.8))]
    text = "Some words. " + notice.replace("free of charge, ", "").replace("Software is", "Program is") + " More words."
    (name, share, start, end), = licenses.find_licenses(text, ready, 0.8)
    assert name == "MIT" and 0.9 < share < 1 and text[start:end].startswith("Permission is")
    assert licenses.find_licenses("Permission is needed to copy software.", ready, 0.8) == []


@pytest.mark.parametrize("text, name", [
    ("Released under the BSD License.", "BSD"), ("Released under the MIT License.", "MIT"), ("Released under the Artistic License.", None),
    ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"), ("Licensed under CC BY 3.0.", "CC-BY-3.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("This work is licensed under the GNU Free Documentation License, version 3.", None),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"), ("Licensed under the Apache License, Version 1.1.", None)])
def test_license_has_its_own_name(text, name):
    ready = [licenses.prepared(n, notice, 0.8) for n, notices in licenses.TEMPLATES.items() for notice in notices]
    assert [f[0] for f in licenses.find_licenses(f"Some words. {text} More words.", ready, 0.8)] == ([name] if name else [])


def test_language_accuracy_on_held_out_documents(spark, data_root):
    from chunkclust.llm.text import documents
    folder = f"{data_root}/sf0.01"
    found = language_id.document_languages(spark, folder).where("held_out")
    rows = found.join(documents(spark, folder, "doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows) > 0


def test_packing_keeps_large_ids_beside_a_null_one(spark):
    ids = [2 ** 60 + 1, None, -5]
    rows = packing.pack_documents(frame(spark, [(i, 10) for i in ids], "doc_id long, size long").coalesce(1)).collect()
    assert {r.doc_id for r in rows} == set(ids)
    assert packing.pack_documents(frame(spark, [], "doc_id long, size long")).collect() == []


def test_line_dedup_runs_twice_and_leaves_other_columns(spark):
    line = "these are the words of one line"
    rows = [(1, line, 7, "x"), (2, f"{line}\nanother text", 8, "y")]
    docs = frame(spark, rows, "doc_id long, text string, items int, _id string")
    once = line_dedup.dedup_lines(docs)
    got = sorted(map(tuple, line_dedup.dedup_lines(once).select("doc_id", "text", "items", "_id", "lines_removed").collect()))
    assert got == [(1, line, 7, "x", 0), (2, "another text", 8, "y", 0)]


def test_mix_with_clashing_names_and_empty_table(spark):
    docs = frame(spark, [(i, "a", 5, "t", i, -i) for i in range(20)], "doc_id long, source string, size long, target string, `_docs` int, `a b` int")
    mix = mixing.plan_mix(docs).collect()
    assert {(r.doc_id, r["_docs"], r["a b"]) for r in mix} == {(i, i, -i) for i in range(20)} and mix[0].target == 150.0 * 2 / 3 * 1.5
    assert mixing.plan_mix(docs.limit(0)).collect() == []
