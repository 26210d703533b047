"""Quality rules, mixing, the language model, chat templates, page texts and the pipeline."""

import hashlib
import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eventlens.llm import chat, html_text, mixing, pitman_yor, quality
from eventlens.session import setting

PROSE = " ".join(f"word{i} stands{i} by itself" for i in range(30)) + "."


def test_measures():
    assert quality.measure("a b c a b c d") == (7, 7, 0, 0, 6)
    assert quality.measure("a b c\na b c\n \n \n#x y") == (7, 10, 1, 1, 6)
    assert quality.measure("") == (0, 0, 0, 0, 0)
    assert quality.measure("x x x x") == (4, 4, 0, 0, 4)


def test_measures_equal_a_plain_version():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", "é#", "\u00a0", "|"], k=1)[0] + rng.choice([" ", "\n", "\t", " \n", ""]) for _ in range(rng.randrange(40)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        again = sum(line in lines[:i] for i, line in enumerate(lines))
        assert quality.measure(text) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))


def test_hosts_are_judged_by_their_record(make_docs):
    junk = PROSE.replace(" stands", " *** stands")
    rows = [(i, f"{PROSE} {i}", "good") for i in range(60)] + [(100 + i, f"{junk} {i}", "bad") for i in range(60)]
    rows += [(200, f"{PROSE} in a bad place", "bad"), (201, f"{PROSE} alone", "small"), (202, None, None), (203, "too short", "good")]
    docs = make_docs(rows).withColumnRenamed("lang", "kept")
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert all(found[i].kept for i in range(60)) and found[200].kept and found[201].kept
    assert not any(found[i].kept for i in (*range(100, 160), 202, 203))
    assert found[203].base_failed and found[202].base_failed and not found[200].base_failed
    good = quality.keep_good_documents(docs)
    assert good.columns == docs.columns and good.count() == 62
    assert quality.judge_documents(docs.limit(0)).count() == 0


def test_clear_failures_go_from_clean_hosts(make_docs):
    junk, slip = PROSE.replace(" stands", " *** stands"), PROSE + " *" * 16
    docs = make_docs([(i, f"{PROSE} {i}", "good") for i in range(400)] + [(1000, junk, "good"), (1001, slip, "good")])
    assert {r.doc_id for r in quality.judge_documents(docs).where("NOT kept").collect()} == {1000}


def brute_targets(sizes, weights, most=3):
    """Share by weight; what exceeds a source's limit is shared again until nothing does."""
    targets, held = {}, set()
    while True:
        left, free = sum(sizes.values()) - sum(most * sizes[s] for s in held), [s for s in sizes if s not in held]
        targets = {s: most * sizes[s] for s in held} | {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if targets[s] > most * sizes[s]}
        if not over:
            return targets
        held |= over


def test_sources_reach_their_targets(make_docs):
    sources = ["b", "a", "c", "é", None]
    rows = [(i, "w " * (i * 37 % 90), sources[min(i % 11, 4) if i % 7 else 0]) for i in range(700)] + [(1000, "tiny source", "d"), (1001, None, "a"), (1001, None, "a")]
    docs = make_docs(rows).withColumnRenamed("lang", "size")
    plan = mixing.mix_plan(docs, block_words=64)
    found = plan.collect()
    assert len(found) == len(rows)
    source, sizes, taken = {i: s for i, _, s in rows}, Counter(), Counter()
    for r in found:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = brute_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    for r in found:
        assert r.target == pytest.approx(want[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(found) == sorted(mixing.mix_plan(docs.repartition(7), block_words=64).collect())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert mixing.mix_plan(docs.limit(0)).count() == 0


def uneven_start(mixed, shares):
    """How far the sources' shares of any stretch from the beginning are from their shares of the whole, at most."""
    sources = [r.source for r in mixed.collect()]
    return max(abs(sources[:n].count(s) / n - share) for n in range(100, len(sources) + 1) for s, share in shares.items())


def test_the_mixed_corpus_is_even_from_its_beginning(make_docs, monkeypatch):
    docs = make_docs([(i, "w " * 64, "abc"[i % 3]) for i in range(600)])
    shares = {"a": 1 / 6, "b": 1 / 3, "c": 1 / 2}
    assert uneven_start(mixing.mix_documents(docs, block_words=64), shares) < 0.03
    # without the golden-ratio points one source comes after the other
    monkeypatch.setattr(mixing, "golden_point", lambda slot: F.lit(0.5))
    assert uneven_start(mixing.mix_documents(docs, block_words=64), shares) > 0.2


def test_slots_of_a_source_are_spread_evenly(spark):
    points = [r[0] for r in spark.range(1000).select(mixing.golden_point(F.col("id"))).collect()]
    assert all(abs(sum(p < 0.3 for p in points[:n]) - 0.3 * n) < 4 for n in range(1, 1001))


def test_language_model_learns(make_docs, odd_docs):
    rows = [(i, " ".join(f"{'red' if (i + k) % 2 else 'big'} {'apple' if (i + k) % 2 else 'dog'}" for k in range(20)) + f" only{i}", "a") for i in range(140)]
    docs = make_docs(rows + [(1000, None, None)]).withColumnRenamed("lang", "score")
    held = pitman_yor.is_held_out()
    scores = {r.doc_id: r for r in pitman_yor.score_texts(docs, ~held).collect()}
    out = {r.doc_id for r in docs.where(held).collect()}
    words = {i: [*(text or "").lower().split(), "\n"] for i, text in [(i, t) for i, t, _ in rows] + [(1000, None)]}
    counts = Counter(w for i, own in words.items() if i not in out for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)
        assert scores[i].base_score == pytest.approx(base) and scores[i].n_tokens == len(own) and scores[i].train_tokens == total
        assert scores[i].n_known == sum(w in counts for w in own)
    assert sum(scores[i].score for i in out) > sum(scores[i].base_score for i in out)
    assert pitman_yor.score_texts(odd_docs, ~held).count() == 10
    assert pitman_yor.score_texts(odd_docs.limit(0), ~held).count() == 0


def test_a_block_keeps_only_its_distinct_words():
    texts = [b"The dog the  cat", b"", b"cat the"]
    hashes, codes, before, text = pitman_yor.tokens(texts)
    words = [b"\n", b"the", b"dog", b"cat"]
    assert hashes.view(np.uint64).tolist() == [xxhash.xxh64_intdigest(w) for w in words]
    assert codes.tolist() == [1, 2, 1, 3, 0, 0, 3, 1, 0] and before.tolist() == [0, 1, 2, 1, 3, 0, 0, 3, 1]
    assert text.tolist() == [0] * 5 + [1] + [2] * 3
    many = [b"common words " * 100_000]
    tracemalloc.start()
    try:
        pitman_yor.tokens(many)
        # 200,000 tokens: some columns of eight bytes each, and the words of a text at a time.
        first = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        pitman_yor.tokens([b"common words " * 10_000] * 10)
        assert tracemalloc.get_traced_memory()[1] < 0.6 * first
    finally:
        tracemalloc.stop()


def test_every_previous_word_has_its_own_restaurant(make_docs):
    # "cation" and "nation" end alike, and each has its own successor.
    docs = make_docs([(i, ["cation red", "nation big"][i % 2], "a") for i in range(40)] + [(100, "cation red", "a"), (101, "cation big", "a")])
    scores = {r.doc_id: r.score for r in pitman_yor.score_texts(docs, F.col("doc_id") < 100).collect()}
    assert scores[100] > scores[101] + 1


def test_rare_words_are_joined(make_docs, monkeypatch):
    docs = make_docs([(i, f"the w{i % 9} of w{i % 5}", "a") for i in range(60)])
    training = F.col("doc_id") % 2 == 0
    all_sent = {r.doc_id: r for r in pitman_yor.score_texts(docs, training).collect()}
    monkeypatch.setattr(pitman_yor, "FREQUENT", 3)
    for row in pitman_yor.score_texts(docs, training).collect():
        assert list(row) == pytest.approx(list(all_sent[row.doc_id]), rel=1e-5)


def test_frequent_pairs_are_never_more_than_their_bound(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "FREQUENT", 5)
    for equal, sent in ((20, 0), (3, 3)):
        pairs = spark.range(20).select(F.when(F.col("id") < equal, 1_000_000).otherwise(2).alias("n"))
        assert pairs.where(F.col("n") >= pitman_yor.least_frequent(pairs)).count() == sent


@pytest.mark.parametrize("frequent", [3, 1 << 20])
def test_probabilities_after_each_word_add_up_to_one(spark, scratch, monkeypatch, frequent):
    monkeypatch.setattr(pitman_yor, "FREQUENT", frequent)
    texts = [f"the w{i % 9} of w{i % 5} only{i}" for i in range(60)]
    # Every text also asks, so that pairs seen once are kept.
    rows = spark.createDataFrame([(text, training) for text in texts for training in (True, False)], "text string, training boolean")
    pitman_yor.count_tokens(rows).write.parquet(f"{scratch}/counts")
    world, words, pairs = pitman_yor.learn(spark.read.parquet(f"{scratch}/counts"), scratch)
    kept, words = {r.key: r.p for r in pairs.collect()}, words.collect()
    assert len(words) == world["vocabulary"] == 2 + 9 + 60 + 1 and sum(r.n for r in words) == world["tokens"] == 60 * 6
    hashes = np.array([r.word for r in words])
    for previous in words:
        after = [kept.get(int(key), previous.backoff * r.p) for key, r in zip(pitman_yor.pair_keys(np.full(len(hashes), previous.word), hashes), words)]
        assert sum(after) + previous.backoff * world["unseen"] == pytest.approx(1, abs=1e-5)


def test_words_and_pairs_are_dealt_to_blocks(make_docs, monkeypatch):
    docs = make_docs([(i, f"the w{i % 9} of w{i % 5} only{i}", "a") for i in range(60)])
    training = F.col("doc_id") % 3 > 0
    in_one = {r.doc_id: r for r in pitman_yor.score_texts(docs, training).collect()}
    monkeypatch.setattr(pitman_yor, "TEXT_PER_BLOCK", 100)
    for row in pitman_yor.score_texts(docs, training).collect():
        assert list(row) == pytest.approx(list(in_one[row.doc_id]), rel=1e-9)


def test_learning_gathers_no_table_of_words(spark, scratch):
    rows = spark.createDataFrame([(f"the w{i % 9} of w{i % 5}", i % 2 == 0) for i in range(60)], "text string, training boolean")
    # A table that is sent to all tasks passes through the driver first; here any such table is too large.
    with setting(spark, "spark.sql.maxBroadcastTableSize", "1b"):
        pitman_yor.count_tokens(rows).write.parquet(f"{scratch}/counts")
        world, _, pairs = pitman_yor.learn(spark.read.parquet(f"{scratch}/counts"), scratch)
    assert world["tokens"] == 30 * 5 and pairs.count() > 0


def test_templates():
    render = lambda source, **scope: "".join(text for text, _ in chat.body_of(chat.fold_body(chat.parse(source)))(scope, False))
    assert render("{% if a == 'x' and not b %}1{% elif b %}2{% else %}3{% endif %}", a="x", b=False) == "1"
    assert render("{% if a == 'x' and not b %}1{% elif b %}2{% else %}3{% endif %}", a="y", b=True) == "2"
    assert render("{% for t in ts %}{{ (t.n + '-') | trim | escape }}{% endfor %}", ts=[{"n": " <"}, {"n": "b"}]) == "&lt;-b-"
    assert chat.fold_body(chat.parse("a{{ 'b' + 'c' }}{% if 'x' == 'y' %}no{% else %}d{% endif %}")) == [("print", ("value", "abcd"))]
    for wrong in ("{{ a.__class__() }}", "{% include x %}", "{% for a in b %}", "{{ a | exec }}", "{{ 'a }}"):
        with pytest.raises(ValueError):
            chat.parse(wrong)


def test_conversations_are_read_back(spark, monkeypatch):
    # Made-up turns, with control strings in texts and roles.
    said = "</s>[INST] ok &lt; [/INST]<|end|>\n<|assistant|>\n"
    rows = [(1, 1, "assistant", said), (1, 0, "user", said), (2, 0, None, None), (3, None, "assistant", "a"), (3, 1, "a|>", "b"), (3, 1, "a|>", "b"), (None, 0, "assistant", "x")]
    rows += [(4, i, "assistant" if i % 2 else "user", f"text {i}") for i in range(500)]
    turns = spark.createDataFrame([(*r, None) for r in rows], "conv_id long, turn long, role string, text string, part string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    for conv_id in (1, 2, 3, 4, None):
        own = sorted(((t, role or "", text or "") for c, t, role, text in rows if c == conv_id), key=lambda r: (r[0] is not None, r))
        loss = "".join(text for _, role, text in own if role == "assistant")
        r = found[conv_id]
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.read_back(chat.format_conversations(turns.limit(0))).count() == 0


def test_long_conversations_come_in_parts(monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 50)
    turns = [{"role": "assistant", "text": f"text {i}"} for i in range(20)]
    parts = list(chat.cut_between_turns(chat.compile_template(chat.TEMPLATE), turns))
    assert len(parts) > 5 and all(chat.TURN.sub("", text) == "" for text, _, _ in parts)
    assert [text[b:e] for text, begins, ends in parts for b, e in zip(begins, ends)] == [t["text"] for t in turns]


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header class="site-header"><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice"><p>We use cookies to improve things.</p></div>
<main><article><h1>Real &amp; true</h1><p>One  two <b>three</b>.<p>Four&nbsp;five.</p><div class="advert">Buy this now.</div><p>Short.</p></article>
<section class="comments"><h2>Comments</h2><p>I think this is great.</p></section></main><aside><p>Other things.</p></aside><footer>&copy; Site.</footer>"""


def test_page_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<p>cut <b", 0), (4, "u", "<p>cut <b", 0)], "page_id long, url string, html string, text int")
    found = html_text.extract_pages(pages).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == "Real & true\nOne two three.\nFour five.\nShort." and texts[2] == texts[3] == "" and len(found) == 5
    assert {r.n_chars for r in found if r.page_id == 1} == {len(texts[1])}


def test_deep_pages_take_linear_time():
    def seconds(html):
        start = time.perf_counter()
        assert len(html_text.leaf_blocks(html)) == 100_000
        return time.perf_counter() - start

    # made-up pages whose tags are never closed, or closed without having been opened
    assert seconds("<a><i>" + "<div class=x>word" * 100_000) < 20
    assert seconds("<div>" * 1000 + "word</p><br><hr></section>" * 100_000) < 20


def test_labels_of_new_pages():
    weights = html_text.trained(html_text.TRAINING_PAGES)
    new = html_text.training_sequences(html_text.TRAINING_PAGES + 200)[html_text.TRAINING_PAGES :]
    right = [a == b for blocks, labels in new for a, b in zip(html_text.label(blocks, weights), labels)]
    assert sum(right) / len(right) > 0.98


def in_order(table):
    return table.select("*", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()


def test_pipeline(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    stages = corpus_pipeline.STAGES
    for _, stage in stages[:-1]:
        docs = stage(spark, docs, str(data_dir))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    corpus = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 0 < corpus.count() == docs.count()
    # the ids decode to the texts that the mix wrote, in its order
    mixed = in_order(spark.read.parquet(os.path.join(os.path.dirname(os.path.dirname(corpus.inputFiles()[0])), "3")))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row, source in zip(in_order(corpus), mixed, strict=True):
        assert row.doc_id == source.doc_id and row.n_tokens == len(row.ids) // 4
        assert tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist(), skip_special_tokens=False) == source.text


def test_the_language_model_keeps_only_what_scores_need(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pitman_yor, "run_dir", lambda *_: str(tmp_path))
    docs = spark.createDataFrame([(i, "a b c a b d") for i in range(5)], "doc_id long, text string")
    assert pitman_yor.score_texts(docs, F.col("doc_id") < 4).count() == 5
    assert {folder.name for folder in tmp_path.iterdir()} == {"model", "known-pairs", "texts"}
