"""Operators over documents against brute force, exact round trips and held-out labels, with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from runwatch.llm import decontamination, language, mixing, quality, queries, simhash, tokens, toxicity
from runwatch.llm.components import component_roots

SCHEMA = "doc_id long, text string, lang string, source string, id string, n long, fp string, word string"
LONG = "alpha beta gamma delta " * 20_000


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source) with further columns whose names operators use inside."""
    return spark.createDataFrame([(*r, "x", 1, "y", "z") for r in rows], SCHEMA)


ODD = [(1, None, None, None), (2, "", "en", "a"), (3, " \n", "en", None), (4, LONG, "en", "a"), (5, "12 34!", "en", "b"), (5, "12 34!", "en", "b")]


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    roots = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[i] for i in range(1, 41)}) == 1 and len({roots[i] for i in range(100, 130)}) == 1
    assert roots[1] != roots[100]
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_fingerprint(text, words):
    tokens_ = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens_[i : i + words]) for i in range(max(1, len(tokens_) - words + 1))] if tokens_ else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition():
    for text in (None, "", "One", "Ä B c d e\x1cf g", "a b c d a b c d e", "x " * 50):
        assert simhash.fingerprint(text, 4) == slow_fingerprint(text, 4)


def test_links_connect_all_close_fingerprints(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**63), 2**63, 60)
    prints = {int(x) for x in base}
    for x in base[:30]:  # chains whose ends are far apart
        for _ in range(6):
            for bit in rng.choice(63, 3, replace=False):
                x ^= np.int64(1) << np.int64(bit)
            prints.add(int(x))
    prints = sorted(prints)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4)
    roots = {r["node"]: r["root"] for r in component_roots(links).collect()}
    values = np.array(prints).view(np.uint64)
    label = list(range(len(prints)))
    for _ in label:
        label = [min(label[j] for j in np.flatnonzero(np.bitwise_count(values ^ v) <= 4)) for v in values]
    found = [roots.get(p, p) for p in prints]
    assert len(set(zip(label, found))) == len(set(label)) == len(set(found))


def test_near_duplicates_of_odd_rows(spark):
    found = by_id(simhash.near_duplicates(documents(spark, ODD)), "fingerprint", "component_id")
    assert found[1] == found[2] == found[3] == ("0" * 16, 1)
    assert found[4][1] == 4 and found[5][1] == 5
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


PHRASE = "one two three four five six seven eight nine ten eleven"


def test_contamination_is_exact(spark):
    rows = [*ODD, (6, "zero ONE, " + PHRASE[4:] + " end", "en", "a"), (7, PHRASE.replace("five", "5"), "en", "a"), (8, "tiny item", "en", "a")]
    bench = spark.createDataFrame([("b", PHRASE), ("a", "Tiny item!"), ("b", PHRASE), ("c", None), (None, "12 34")], "item_id string, text string")
    found = by_id(decontamination.contamination(documents(spark, rows), bench), "n_words", "n_hit", "items")
    assert found[6] == (13, 11, ["b"]) and found[7] == (11, 0, []) and found[8] == (2, 2, ["a"])
    assert found[1] == found[2] == (0, 0, []) and found[5] == (2, 2, []) and found[4] == (80_000, 0, [])
    wider = documents(spark, [(7, PHRASE.replace("seven", "extra seven"), "en", "a"), (8, PHRASE, "en", "a")])
    near = decontamination.find_passages(wider, bench, near=1).distinct().collect()
    assert {(r["doc_id"], r["exact"]) for r in near} == {(7, False), (8, True)}
    assert decontamination.contamination(documents(spark, []), bench).count() == 0
    twins = documents(spark, [(None, PHRASE, "en", "a"), (None, "clean text", "en", "a"), (3, "clean text", "en", "a"), (3, PHRASE, "en", "a")])
    hits = decontamination.contamination(twins, bench).collect()
    assert sorted((str(r["doc_id"]), r["n_hit"]) for r in hits) == [("3", 0), ("3", 11), ("None", 0), ("None", 11)]


def test_edited_passages_are_proximity_matches(spark):
    rng = np.random.default_rng(4)
    item = [f"w{i}" for i in range(40)]
    edited = " ".join(w if i % 9 else f"new{i}" for i, w in enumerate(item))  # never ten words in a row are intact
    scattered = " ".join(rng.permutation(item))
    bench = spark.createDataFrame([("x", " ".join(item))], "item_id string, text string")
    docs = documents(spark, [(1, edited, "en", "a"), (2, scattered, "en", "a"), (3, " ".join(item), "en", "a")])
    found = by_id(decontamination.contamination(docs, bench), "n_hit", "near_items")
    assert found == {1: (0, ["x"]), 2: (0, []), 3: (40, [])}


def test_phrases_equal_a_plain_search(spark):
    rng = np.random.default_rng(11)
    texts = [" ".join(rng.choice(list("abcd"), rng.integers(0, 60))) for _ in range(80)]
    items = [(str(i), " ".join(rng.choice(list("abcd"), n))) for i, n in enumerate((2, 4, 4, 5, 9))]
    found = by_id(decontamination.contamination(documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]),
                                                spark.createDataFrame(items, "item_id string, text string"), 4, 0), "n_hit", "items")
    for i, text in enumerate(texts):
        own, hit, names = text.split(), set(), set()
        for name, item in items:
            w = item.split()
            for phrase in (w[k : k + 4] for k in range(max(1, len(w) - 3))):
                for at in range(len(own) - len(phrase) + 1):
                    if own[at : at + len(phrase)] == phrase:
                        hit |= set(range(at, at + len(phrase)))
                        names.add(name)
        assert found[i] == (len(hit), sorted(names))


def test_targets_fill_up_by_weight(spark):
    rows = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 30)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(rows, [5, 2, 1], 1.5, 2.0).collect()}
    assert found["a"] == 20 and found[None] == 60
    assert found["b"] == pytest.approx(280 * 2 / 3) and found["c"] == pytest.approx(280 / 3)


def test_mix_reaches_targets_and_reruns_agree(spark):
    rows = [(i, "w " * (i % 50), "en", "abc"[i % 3]) for i in range(900)]
    docs = documents(spark, rows + ODD)
    found = mixing.mix(docs, [5, 2, 1], 1.5, 2.0).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix(docs, [5, 2, 1], 1.5, 2.0).collect()), key=str)
    assert all(0 <= r["copies"] <= 2 and r["taken"] == r["copies"] * r["size"] for r in found)
    assert len(found) == len(rows) + len(ODD)
    c = [r for r in found if r["source"] == "c"]
    assert abs(sum(r["taken"] for r in c) - c[0]["target"]) < 100
    assert mixing.mix(documents(spark, []), [5, 2, 1], 1.5, 2.0).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y and y not in toxicity.LOOKALIKES.get(x, "") and x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_lexicon_matches_like_edit_distance():
    terms = ["grumpf", "blorkelish", "scum", "zap"]
    lexicon, rng = toxicity.FuzzyLexicon(terms), np.random.default_rng(3)
    words = [*terms, "", "scvm", "5cum", "scam", "zapp", "gr0mpf", "gr00mpf", "bl0rkel1sh", "blrkelisch"]
    for term in terms * 60:
        letters = list(term)
        for _ in range(rng.integers(1, 4)):
            at = rng.integers(len(letters))
            letters[at : at + rng.integers(0, 2)] = rng.choice(list("agrumpfx1"), rng.integers(0, 2)).tolist()
            letters = letters or ["g"]
        words.append("".join(letters))
    for word in words:
        near = [(edit_distance(term, word), term) for term in terms]
        near = [(d, term) for d, term in near if d <= toxicity.edits_allowed(len(term))]
        found = lexicon.match(word)
        assert found == lexicon.match(word) and (found is None) == (not near), (word, found, near)
        assert found is None or (found[1] == 0) == (word == found[0]) and (min(near)[0], found[0]) in near, word


def test_toxicity_learns_terms_and_spares_quotations(spark):
    rows = [(i, f"plain words number n{i} here m{i}" + (" you grumpf" if i % 4 == 0 else ""), "en", "a") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    lexicon = toxicity.learn(documents(spark, rows), labels)
    tests = [(300, "what a GRUMPFF!", "en", "a"), (301, 'they wrote "grumpf" there', "en", "a"), (302, "plain words", "en", "a"), (303, "you,grumpf", "en", "a"), (304, "a grumpf's gr0mpf", "en", "a"), *ODD]
    found = by_id(toxicity.toxicity(documents(spark, tests), lexicon), "predicted")
    assert found == {300: 1, 301: 0, 302: 0, 303: 1, 304: 1, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0}
    nothing = toxicity.learn(documents(spark, []), labels)
    assert nothing == {} and toxicity.toxicity(documents(spark, ODD), nothing).count() == len(ODD)


def test_quality_rejects_unlike_text(spark):
    rng = np.random.default_rng(2)
    words = ["river", "stone", "walks", "under", "light", "green", "house", "seven"]
    rows = [(i + 10, " ".join(rng.choice(words, 60)), "en" if i % 2 else None, "a") for i in range(200)]
    rows += [(900, "QX!! ZVW!! " * 30, "en", "a"), (901, " ".join(rng.choice(words, 60)), "xx", "a"), *ODD[:3]]
    good = spark.createDataFrame([(i + 10,) for i in range(190)] + [(None,)], "doc_id long")
    found = by_id(quality.quality_scores(documents(spark, rows), good), "accepted")
    assert not found[900] and found[901] and found[1] and found[2] and sum(found.values()) >= 198
    assert all(by_id(quality.quality_scores(documents(spark, ODD), good.limit(0)), "accepted").values())


def test_quality_tells_prose_from_junk_in_a_rare_script(spark):
    rng = np.random.default_rng(5)
    latin = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 6)) for _ in range(300)]
    cyrillic = ["река", "камень", "ходит", "под", "светом", "зелёный", "дом", "семь"]
    rows = [(i, " ".join(rng.choice(latin, 400)), "en", "a") for i in range(100)]
    rows += [(i, " ".join(rng.choice(cyrillic, 60)), "ru", "a") for i in range(100, 160)]
    mixed = ["".join(rng.permutation(list(word))) for word in rng.choice(cyrillic, 60)]
    rows += [(900, " ".join(mixed), "ru", "a"), (901, " ".join(rng.choice(cyrillic, 60)), "ru", "a")]
    found = by_id(quality.quality_scores(documents(spark, rows), spark.range(160).toDF("doc_id")), "accepted")
    assert not found[900] and found[901]


def test_ngram_counts_are_complete(monkeypatch):
    monkeypatch.setattr(quality, "COUNT_CHARS", 7)
    texts, counts = ["abcabcabc", "", "я𝄞\x00 abc"], Counter()
    for grams, n in quality.ngram_counts(texts):
        counts.update(dict(zip(grams, n.tolist())))
    whole = "\n\n\n" + "".join(t + "\n\n\n" for t in texts)
    assert counts == Counter(whole[i : i + 4] for i in range(len(whole) - 3))


def test_languages(spark):
    texts = {"aa": "kato malo pire dusa", "bb": "strunk wolth grimpf schalt"}
    rows = [(i * 10 + j, " ".join(np.random.default_rng(i).permutation(t.split())), lang, "a") for i in range(20) for j, (lang, t) in enumerate(texts.items())]
    model = language.train(documents(spark, rows + ODD[:1]).select("doc_id", "text", "lang"))
    found = by_id(language.identify(documents(spark, [(500, "MALO dusa kato", None, None), (501, "grimpf wolth", "aa", None), (502, "½ ² ③ 12", None, None), *ODD]), model), "lang_pred")
    assert found == {500: "aa", 501: "bb", 502: "und", 1: "und", 2: "und", 3: "und", 4: found[4], 5: "und"}


def test_texts_far_from_every_language_are_told(spark):
    rng = np.random.default_rng(6)
    words = {lang: ["".join(rng.choice(list(letters), 5)) for _ in range(60)] for lang, letters in (("aa", "abcdefgh"), ("bb", "ijklmnop"), ("cc", "qrstuvwx"))}
    text = lambda lang: " ".join(rng.choice(words[lang], 60))
    model = language.train(documents(spark, [(i, text(lang), lang, "a") for i in range(80) for lang in ("aa", "bb")]))
    found = by_id(language.identify(documents(spark, [(i, text("aabbcc"[i % 3 * 2 :][:2]), None, None) for i in range(60)]), model), "near")
    assert not any(found[i] for i in range(2, 60, 3)) and sum(found[i] for i in range(60) if i % 3 < 2) >= 36
    assert by_id(language.identify(documents(spark, ODD), language.train(documents(spark, []))), "lang_pred")[4] == "und"


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_prefix_counts_equal_whole_encodings(spark, tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "SLICE_BYTES", 100)
    whole = Tokenizer.from_str(tokenizer)
    count = lambda text: len(whole.encode(text, add_special_tokens=False))
    texts = [
        "It's a Test, isn't it?", "a b c\x1cd\x85e", "x<|endoftext|>y <|startoftext|>", "é ́x ΣΑΣ İ", "''s 're 12 3a",
        "日本語 text 👩‍👩‍👧", "\n\t", "a" * 300, "word " * 3000, "end", "start over", "日本語のテキストには空白がありません。" * 9 + " b 👩‍👩‍👧" * 4,
    ]
    rows = [(i + 10, t, None, None) for i, t in enumerate(texts)] + ODD
    stored = tokens.prefix_counts(documents(spark, rows), tokenizer)
    points = by_id(stored, "ends", "counts")
    for i, text, *_ in rows:
        text = text or ""
        ends, counts = points[i]
        assert not text.split() or (counts[-1], ends[-1]) == (count(text), len(text.rstrip(" \n\t"))), text
        ends_of_tokens = [end for _, end in whole.encode(text, add_special_tokens=False).offsets]
        for end, n in list(zip(ends, counts))[:60]:
            assert sum(e <= end for e in ends_of_tokens) == n, (text, end)
    for limit in (0, 4, 50):
        found = by_id(tokens.within_budget(stored, limit), "n_tokens", "over_limit", "cut_chars", "n_bytes")
        for i, text, *_ in rows:
            total, cut = count(text or ""), max([0, *(e for e, n in zip(*points[i]) if n <= limit)])
            assert found[i] == (total, total > limit, cut if total > limit else None, len((text or "").encode())), text
    assert tokens.prefix_counts(documents(spark, []), tokenizer).count() == 0


def test_cuts_use_the_whole_budget(spark, tokenizer):
    from tokenizers import Tokenizer

    text = "unbelievably, it's re-encoded: x=12345; antidisestablishmentarianism 電池OK (end)"
    ends = [end for _, end in Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).offsets]
    stored = tokens.prefix_counts(documents(spark, [(1, text, None, None)]), tokenizer)
    for limit in range(len(ends)):
        cut = max([0, *(e for e in ends if sum(other <= e for other in ends) <= limit)])
        assert by_id(tokens.within_budget(stored, limit), "cut_chars") == {1: cut}, limit


def test_held_out_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, root).filter("held_out").join(docs, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.95 * len(rows)


def test_pipeline_stages_take_odd_rows(spark, data_dir):
    import corpus_pipeline

    root = os.path.join(data_dir, "sf0.001")
    docs = documents(spark, ODD + [(6, None, "en", "a"), (7, "a short clean text of its own", "en", "a")])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0
        kept = stage(spark, docs, root)
        assert set(docs.columns) <= set(kept.columns) and kept.filter("doc_id = 7").count() >= (stage is not corpus_pipeline.mix_sources)
    once = corpus_pipeline.drop_near_duplicates(spark, docs, root)
    assert sorted(r["doc_id"] for r in once.collect()) == [1, 4, 5, 7]


def test_pipeline_decides_by_row(spark, data_dir):
    import corpus_pipeline

    root = os.path.join(data_dir, "sf0.001")
    passage = spark.read.parquet(f"{root}/benchmark.parquet").first()["text"]
    rows = [(None, passage, "en", "a"), (9, passage, "en", "a"), (9, "a short clean text", "en", "a"), (None, "some other words here", "en", "a")]
    docs = documents(spark, rows)
    texts = lambda df: sorted(r["text"] for r in df.collect())
    clean = ["a short clean text", "some other words here"]
    assert texts(corpus_pipeline.remove_benchmark(spark, docs, root)) == clean
    assert texts(corpus_pipeline.drop_near_duplicates(spark, docs, root)) == sorted([passage, *clean])


def test_item_digest(spark, data_dir):
    row = queries.benchmark_contamination(spark, os.path.join(data_dir, "sf0.001")).filter("not contaminated").first()
    assert row["items_sha256"] == hashlib.sha256(b"").hexdigest() and row["n_items"] == row["n_hit"] == 0
