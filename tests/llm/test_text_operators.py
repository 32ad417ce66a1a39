"""Text operators against plain versions of the same rules, on small made-up documents."""

import collections
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from termwise.llm import arrays, language_model, languages, leaks, mixing, near_copies, ngram_trie, quality, sharding, tokens, topk, toxicity, trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_texts(count, seed=3, vocabulary=400, longest=120):
    """Made-up prose with near copies, exact copies, and odd rows: null, empty, blank and one long text."""
    rng = np.random.default_rng(seed)
    names = ["".join(rng.choice(list("abdegilmnorstu"), rng.integers(2, 8))) for _ in range(vocabulary)]
    out = []
    for i in range(count):
        if i % 5 == 4:
            words = out[rng.integers(0, len(out))].split(" ")
            for _ in range(rng.integers(0, 4)):
                words[rng.integers(0, len(words))] = str(rng.choice(names))
            out.append(" ".join(words))
        else:
            out.append(" ".join(rng.choice(names, rng.integers(1, longest))))
    return [*out, None, "", " \n\t", " ".join(rng.choice(names, 6000)), out[0], out[0].upper(), "one two", "One  two"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_texts(120)
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t) if t else 0) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[3], None, "s1", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_and_shingles_match_a_plain_split():
    texts = made_texts(40)
    w = arrays.words(arrays.texts(pa.array(texts)))
    plain = [words_of(t) for t in texts]
    assert w.per_text().tolist() == [len(p) for p in plain]
    by_hash = collections.defaultdict(set)
    for h, word in zip(w.hashes.tolist(), (x for p in plain for x in p)):
        by_hash[h].add(word)
    assert all(len(v) == 1 for v in by_hash.values()) and len(by_hash) == len({x for p in plain for x in p})
    rows, _ = arrays.shingles(w, 4)
    sets = [{tuple(p[i : i + 4]) for i in range(max(1, len(p) - 3))} if p else set() for p in plain]
    assert np.bincount(rows, minlength=len(texts)).tolist() == [len(s) for s in sets]


def plain_components(rows, n, percent):
    sets = [frozenset(tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))) if (w := words_of(t)) else frozenset() for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                label = [label[i] if x == label[j] else x for x in label]
    least = {}
    for (doc, _), x in zip(rows, label):
        if doc is not None:
            least[x] = min(doc, least.get(x, doc))
    return sorted((-1 if d is None else d, len(s), least.get(x, -1)) for (d, _), s, x in zip(rows, sets, label))


@pytest.mark.parametrize("n,percent,piece", [(4, 85, 3000), (5, 80, 3000), (1, 60, 3)])
def test_links_match_all_pairs(spark, docs, monkeypatch, n, percent, piece):
    monkeypatch.setattr(near_copies, "PIECE_SETS", piece)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    got = near_copies.link_documents(docs.select("doc_id", "text"), n, percent).fillna(-1).collect()
    assert sorted(map(tuple, got)) == plain_components(rows, n, percent)


def test_one_document_of_each_group_stays(spark, docs, empty):
    kept = [r["doc_id"] for r in near_copies.one_of_each(docs).collect()]
    links = near_copies.link_documents(docs.select("doc_id", "text"), 5, 80).collect()
    assert sorted(kept) == sorted({r["doc_id"] for r in links if r["doc_id"] == r["component_id"]})
    assert near_copies.one_of_each(empty).count() == 0


def test_other_texts_under_a_repeated_id_stay(spark):
    a, b = "one two three four five six seven", "a text of its own that nothing else repeats"
    rows = [(5, a), (3, a), (5, b), (3, a), (7, None), (7, None), (None, a), (None, b), (None, "no other text has these few words")]
    kept = near_copies.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, a), (5, b), (7, None), (7, None), (None, rows[-1][1])], key=str)


def test_set_join_over_a_tree_matches_all_pairs():
    rng = np.random.default_rng(1)
    for percent in (50, 85, 100):
        sets = [np.unique(rng.integers(0, 30, rng.integers(0, 25))) for _ in range(60)]
        label = trie.link_sets(sets, percent)
        plain = list(range(60))
        for i in range(60):
            for j in range(i):
                both = len(np.intersect1d(sets[i], sets[j]))
                if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    plain = [plain[i] if x == plain[j] else x for x in plain]
        assert len(set(zip(label.tolist(), plain))) == len(set(label.tolist())) == len(set(plain))


def test_mix_meets_its_targets(spark, docs, empty):
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0)).cast("long").alias("size"))
    plan = mixing.MixPlan(block_words=8)
    placed, pieces = mixing.mix(sized, plan)
    rows = {(r["_source"], r["_at"]): r for r in placed.filter("size > 0").collect()}
    taken = collections.Counter()
    for r in pieces.collect():
        taken[r["_source"], r["_at"]] += r["n_words"]
    assert all(taken[k] <= 2 * rows[k]["size"] for k in taken)
    for source in {k[0] for k in rows}:
        target = next(r["target"] for k, r in rows.items() if k[0] == source)
        assert abs(sum(n for k, n in taken.items() if k[0] == source) - target) <= 16
    again = collections.Counter()
    for r in mixing.mix(sized.repartition(5), plan)[1].collect():
        again[r["_source"], r["_at"]] += r["n_words"]
    assert again == taken
    assert mixing.mixed_documents(empty).count() == 0


def test_targets_reshare_what_exceeds_a_limit():
    got = mixing.targets([10, 100, 0, 50], mixing.MixPlan())
    assert got[0] == 20 and got[2] == 0 and sum(got) == pytest.approx(240) and got[3] == 100 and got[1] == 120


def test_permutation_visits_every_place_once():
    for size in (1, 2, 5, 64, 1000):
        key = np.full(size, 12345, dtype=np.uint64)
        assert sorted(mixing.permuted(np.arange(size), size, key).tolist()) == list(range(size))


def test_mixed_documents_are_runs_of_the_originals(spark, docs):
    originals = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = mixing.mixed_documents(docs, mixing.MixPlan(block_words=16)).collect()
    assert rows and max(collections.Counter(r["doc_id"] for r in rows if r["doc_id"] not in (None, 3)).values()) == 2
    for r in rows:
        assert all(run in originals[r["doc_id"]] for run in r["text"].split("\n")) and r["n_chars"] in (len(r["text"]), len(originals[r["doc_id"]]))


def test_shards_are_gapless_and_grow_in_place(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_PART", 4)
    rows = sharding.assign_shards(docs.withColumn("shard", F.lit("clash")), 5).withColumn("grown", sharding.shard_of(F.col("doc_id"), 6)).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown"] in (r["shard"], 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == docs.count()
    assert sharding.assign_shards(empty, 5).count() == 0


def test_top_matches_are_exact(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-20, 20, (300, 12))
    vectors[7] = vectors[8]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, []), (301, [1, 2])], "vec_id long, codes array<long>")
    got = collections.defaultdict(list)
    for r in topk.top_matches(rows, rows.filter("vec_id % 20 = 0"), 6).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    full = np.zeros((302, 12), dtype=int)
    full[:300], full[301, :2] = vectors, (1, 2)
    for q in range(0, 302, 20):
        score = full @ full[q]
        best = [i for i in np.lexsort((np.arange(302), -score)) if i != q][:6]
        assert got[q] == [(i, score[i]) for i in best]


def test_essential_lists_follow_from_the_bounds():
    # Ranges 10, 6 and 2 with a least of 0 each; the rest after a list gives at most 18, 8, 2, 0.
    least, most = np.zeros(4), np.array([18, 8, 2, 0])
    assert [topk.essential_lists(least, most, floor) for floor in (-np.inf, 0, 2, 3, 8, 9, 18)] == [3, 3, 3, 2, 2, 1, 1]


def test_leaks_are_found_and_clean_texts_left(spark, docs, empty):
    items = [(1, "which word follows the seventh lamp of the old harbour wall\nit is the lantern word"), (2, "short one. yes"), (3, None), (4, "")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    base = "plain filler text " * 60
    planted = [(1, base + items[0][1] + " " + base), (2, base), (3, items[0][1].split("\n")[0]), (4, None), (5, items[0][1].upper())]
    got = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in leaks.find_leaks(spark.createDataFrame(planted, "doc_id long, text string"), bench).collect()}
    assert got[1] == [1] and got[5] == [1] and got[2] == [] and got[4] == []
    assert leaks.find_leaks(docs, bench.limit(0)).filter(F.size("leaks") > 0).count() == 0
    assert leaks.find_leaks(empty, bench).count() == 0


def test_leaks_match_scoring_every_item_for_every_passage(monkeypatch):
    # Made-up items: runs of words of made-up texts, some with other words between.
    monkeypatch.setattr(leaks, "WALKED", 7)
    rng = np.random.default_rng(5)
    made = [t for t in made_texts(150) if t]
    items = []
    for i in range(140):
        of = made[rng.integers(0, len(made))].split() or ["blank"]
        start = rng.integers(0, len(of))
        part = [w if rng.random() < 0.93 else "other" for w in of[start : start + rng.integers(3, 40)]]
        items.append((i, " ".join(part[:-3]) + "\n" + " ".join(part[-3:])))
    index, found = leaks.ItemIndex(items), 0
    lengths = {i: len(t.split()) for i, t in items}
    df = collections.Counter(w for _, t in items for w in set(words_of(t)))
    mean, step = sum(lengths.values()) / len(items), max(32, max(lengths.values()) + 4)
    gains = {}
    for i, t in items:
        own = {
            w: math.log1p((len(items) - df[w] + 0.5) / (df[w] + 0.5)) * c * 2.2 / (c + 1.2 * (0.25 + 0.75 * lengths[i] / mean))
            for w, c in collections.Counter(words_of(t)).items()
        }
        gains[i] = {w: g / sum(own.values()) for w, g in own.items()}
    got = index.find(arrays.words(arrays.texts(pa.array(made))), 0.5, 0.5)
    hashed = lambda part: arrays.words(arrays.texts(pa.array([part]))).hashes
    parts = {i: [hashed(x) for x in leaks.split_item(t)] for i, t in items}
    for row, text in enumerate(made):
        want, w = {}, words_of(text)
        for start in range(0, len(w), step):
            passage = w[start : start + 2 * step]
            held = hashed(" ".join(passage))
            for i, (question, answer) in parts.items():
                score = sum(gains[i].get(x, 0) for x in set(passage))
                if score < 0.5:
                    continue
                shares = leaks.overlap(question, held), leaks.overlap(answer, held)
                if min(shares) >= 0.5 or leaks.overlap(np.r_[question, answer], held) >= 0.8:
                    want[i] = max(score, want.get(i, 0))
        assert got.get(row, {}).keys() == want.keys()
        assert all(abs(got[row][i][0] - want[i]) < 1e-3 for i in want)
        found += len(want)
    assert found > 100


def test_one_long_item_leaves_passages_short(spark):
    item = "the third bell rang before the tide turned\nat noon"
    items = [(1, item), (2, " ".join(f"word{i}" for i in range(4000)) + ". end"), (1, "a second text of the first item\nwith its answer")]
    planted = [(1, "filler words " * 900 + item + " more filler" * 900), (2, items[1][1]), (3, item + " " + items[2][1])]
    found = leaks.find_leaks(spark.createDataFrame(planted, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in found.collect()} == {1: [1], 2: [2], 3: [1]}


def test_token_counts_match_a_plain_split(spark, docs):
    pieces = {c: -9.0 for c in "abdegilmnorstu" + tokens.MARK} | {"an": -5.0, "st": -5.0, "to": -5.5, tokens.MARK + "a": -6.0, "ing": -4.0, "mon": -7.0, "on": -6.0}
    vocabulary = tokens.Vocabulary.of(pieces)
    got = sorted((r["doc_id"] or -1, r["n_words"], r["n_tokens"]) for r in tokens.count_tokens(docs, vocabulary).collect())
    plain = lambda t: [tokens.count_one((tokens.MARK + w).encode(), vocabulary) for w in WORD.findall(t or "")]
    assert got == sorted((r["doc_id"] or -1, len(c), sum(c)) for r in docs.collect() for c in [plain(r["text"])])
    long = spark.createDataFrame([(1, "a" * 500 + " béb")], "doc_id long, text string")
    assert tokens.count_tokens(long, vocabulary).first()["n_tokens"] == sum(plain("a" * 500 + " béb"))


def test_elias_fano_gives_back_what_was_stored(tmp_path):
    rng = np.random.default_rng(2)
    for top in (10, 1 << 20, 1 << 62):
        values = np.unique(rng.integers(0, top, 700).astype(np.uint64))
        coded = ngram_trie.EliasFano.encode(values)
        assert (coded.get(np.arange(len(values))) == values).all()
        asked = np.r_[values, rng.integers(0, top, 500).astype(np.uint64)]
        place = np.searchsorted(values, asked).clip(0, len(values) - 1)
        assert (coded.find(asked) == np.where(values[place] == asked, place, -1)).all()


def test_likelihood_matches_plain_counts(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(language_model, "SENT_TOKENS", 900)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 1500)
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", 1 / 100)
    held = F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False))
    rows = [(r["doc_id"], [*words_of(r["text"]), None], r["held"]) for r in docs.withColumn("held", held).collect()]
    one, two, starts = collections.Counter(), collections.Counter(), 0
    for _, w, out in rows:
        if not out:
            one.update(w)
            two.update(zip(["start", *w], w))
            starts += 1
    total, prior = sum(one.values()), 50.0
    space = total + len(one) + 1
    want = sorted(
        (
            -1 if d is None else d,
            len(w),
            sum(x in one for x in w),
            sum(math.log10((one[x] + 1) / space) for x in w),
            sum(math.log10((two[v, x] + prior * (one[x] + 1) / space) / ((one[v] if i else starts) + prior)) for i, (v, x) in enumerate(zip(["start", *w], w))),
        )
        for d, w, _ in rows
    )
    found = language_model.score_texts(docs.select("doc_id", "text", held.alias("held_out")), prior).fillna(-1)
    got = sorted(map(tuple, found.select("doc_id", "n_tokens", "n_known", "base_score", "score").collect()))
    assert [g[:3] for g in got] == [w[:3] for w in want] and found.first()["train_tokens"] == total
    assert np.allclose([g[3] for g in got], [w[3] for w in want]) and np.allclose([g[4] for g in got], [w[4] for w in want], atol=0.05, rtol=1e-4)
    assert language_model.score_texts(empty.select("doc_id", "text", F.lit(False).alias("held_out"))).count() == 0


def test_no_word_sends_more_than_its_share_to_a_shard(spark, monkeypatch):
    # Made-up texts in which two words that always stand together each make up 1/300 of all tokens.
    rng = np.random.default_rng(8)
    texts = [" ".join(["salt lake" if n % 300 == 0 else f"w{rng.integers(0, 9000)}" for n in range(3000)]) for _ in range(40)]
    made = spark.createDataFrame([(i, t, i % 4 == 1) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 1000)
    counts = language_model._counts(made, lambda token, before: token)
    frequent = language_model._frequent(made, counts, 90_000)
    assert {arrays.hash_word("salt"), arrays.hash_word("lake")} <= set(frequent.words.tolist())
    _, token, before = language_model.tokens(made.filter("not held_out").toArrow().combine_chunks().to_batches()[0])
    pair, home = frequent.homes(token, before, frequent.rank(token))
    assert np.unique(home[pair < 0], return_counts=True)[1].max() <= 2 * 1000 / 4
    assert (pair[(token == arrays.hash_word("lake"))] >= 0).all()


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(6)
    rows, emit, moves = np.repeat([0, 2, 3], [4, 1, 3]), rng.normal(size=8), rng.normal(size=(2, 2))
    good, expected = quality.chain(emit, rows, moves)
    want, pairs = [], np.zeros((2, 2))
    for text in (0, 2, 3):
        e = emit[rows == text]
        paths = np.array(np.meshgrid(*[[0, 1]] * len(e), indexing="ij")).reshape(len(e), -1).T
        weight = np.array([np.exp(p @ e + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        weight /= weight.sum()
        want += (weight @ paths).tolist()
        for p, w in zip(paths, weight):
            for a, b in zip(p, p[1:]):
                pairs[a, b] += w
    assert np.allclose(good, want) and np.allclose(expected, pairs)


def labelled_texts():
    """Made-up clean prose and shouting lines, some with a made-up insult."""
    rng = np.random.default_rng(8)
    texts = [t for t in made_texts(300, seed=9) if t and t.strip()][:300]
    rows = []
    for i, t in enumerate(texts):
        bad, rude = rng.random() < 0.3, rng.random() < 0.3
        t = t + " grumblewort " + t[:20] if rude else t
        rows.append((i, "Fine line here.\n" + "!! ".join(t.upper().split()) + "!!" if bad else t, int(not bad), int(rude)))
    return rows


def test_quality_and_toxicity_hold_out(spark):
    rows = labelled_texts()
    train = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 4 != 2]
    test = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 4 == 2]
    column = arrays.texts(pa.array([r[1] for r in test]))
    model = quality.train(spark.createDataFrame([(r[1], r[2]) for r in train], "text string, label int"))
    assert np.mean((model.score(column) >= 0.5) == [r[2] for r in test]) >= 0.95
    rude = toxicity.train(spark.createDataFrame([(r[1], r[3]) for r in train], "text string, label int"))
    assert np.mean((rude.score(column) >= 0.3) == [r[3] for r in test]) >= 0.95
    odd = arrays.texts(pa.array([None, "", " \n", "x" * 100_000]))
    for m in (model, rude, quality.train(spark.createDataFrame([], "text string, label int")), toxicity.train(spark.createDataFrame([("a", 1)], "text string, label int"))):
        assert ((m.score(odd) >= 0) & (m.score(odd) <= 1)).all()


def test_languages_hold_out(spark, docs):
    rng = np.random.default_rng(5)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["é", "eau", "tre"]}
    rows = [("".join(rng.choice(s, 40)), name) for name, s in sounds.items() for _ in range(40)]
    model = languages.train(spark.createDataFrame(rows, "text string, label string"))
    odd = [("kato mikato", "x"), (None, "x"), ("12 !?", "x"), ("schung ererung", "x")]
    got = languages.predict(spark.createDataFrame(odd, "text string, lang_pred string"), model).collect()
    assert [r["lang_pred"] for r in got] == ["aa", "und", "und", "bb"] and all(0 <= r["score"] <= 1 for r in got)
    nothing = languages.train(spark.createDataFrame([], "text string, label string"))
    assert {r["lang_pred"] for r in languages.predict(docs, nothing).collect()} == {"und"}


def test_kernel_counts_shared_grams():
    found = languages.presence(arrays.texts(pa.array(["abc", "abd", "", None])))
    assert languages.kernel(found, found)[0, 0] == pytest.approx(1) and languages.kernel(found, found)[0, 2] == 0
    assert languages.kernel(found, found)[0, 1] == pytest.approx(3 / 6)


def test_pipeline_stages_keep_columns_of_any_name(spark, docs, tmp_path):
    items = spark.createDataFrame([(1, "made up question of the test set?\nits answer")], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    clashing = ("score", "leaks", "size", "lang_pred", "_text", "_taken", "_text_key", "_id", "_row", "shard", "slot")
    named = docs.select("*", *[F.concat(F.lit("own "), "doc_id").alias(c) for c in clashing])
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, named, str(tmp_path))
        rows = out.filter("doc_id is not null").collect()
        last = name == corpus_pipeline.STAGES[-1][0]
        assert rows and (last or out.columns == named.columns), name
        own = [f"own_{c}" if last and c in ("shard", "slot") else c for c in clashing]
        assert all(r[c] == f"own {r['doc_id']}" for r in rows for c in own), name


def test_slots_and_blocks_meet_by_shuffle(spark, docs):
    _, pieces = mixing.mix(docs.select("doc_id", "source", F.length("text").cast("long").alias("size")).fillna(0, ["size"]))
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_source" in plan and "BroadcastExchange" not in plan.split("MapInPandas")[0].rsplit("SortMergeJoin", 1)[1]


def stored_labels(spark, folder, toxic):
    """Made-up texts, every third one with a made-up insult, and labels by ``toxic`` (doc_id -> 0, 1 or None)."""
    rows = [(i, t, int(rude)) for i, t, _, rude in labelled_texts()]
    rows = [(i, t) for i, t, _ in rows] + [(900, None), (901, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, toxic(i)) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return len(rows)


@pytest.mark.parametrize("label", [1, 0, None])
def test_toxicity_with_labels_of_one_kind(spark, tmp_path, label):
    count = stored_labels(spark, tmp_path, lambda i: label)
    rows = toxicity.document_toxicity(spark, str(tmp_path)).collect()
    assert len(rows) == count and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert {r["held_out"] for r in rows} == {True, False} and {r["predicted"] for r in rows} == {label or 0}


def test_toxicity_of_held_out_documents(spark, tmp_path):
    rude = {i: int(r) for i, _, _, r in labelled_texts()}
    stored_labels(spark, tmp_path, rude.get)
    rows = [r for r in toxicity.document_toxicity(spark, str(tmp_path)).collect() if r["held_out"] and r["doc_id"] in rude]
    assert np.mean([r["predicted"] == rude[r["doc_id"]] for r in rows]) >= 0.95


def test_shift_parts_both_kinds():
    low, high = np.array([0.1, 0.2]), np.array([0.01, 0.02])
    shift = toxicity.best_shift(low, high, 0.3, doubt=0)
    move = lambda p: 1 / (1 + (1 - p) / p * np.exp(-shift))
    assert (move(low) > 0.3).all() and (move(high) < 0.3).all()
    assert toxicity.best_shift(np.array([0.9]), np.array([0.1]), 0.3) == 0 == toxicity.best_shift(low, high[:0], 0.3)
