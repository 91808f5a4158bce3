"""Corpus operators against brute force, on small rows built here; all personal data and keys are made up."""

import hashlib
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tickwise.llm import (
    components,
    decontamination,
    jobs,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    quality_model,
    quality_rules,
    ranks,
    secret_scan,
    sharding,
    toxicity,
)

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "the cat sat on the mat " * 9), (6, "Zażółć 😀 gęślą " * 40),
       (6, "Zażółć 😀 gęślą " * 40), (None, "no key here")]
PROSE = "A quiet river runs below the old stone bridge while farmers carry apples to the early market in town."


@pytest.fixture(scope="module")
def odd(spark):
    # Clashing extra columns must neither break an operator nor leak into its result.
    return spark.createDataFrame([(i, t, "x", 0.5) for i, t in ODD], "doc_id bigint, text string, found string, score double")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_rules_count_like_brute_force(spark, odd, none):
    ratios = quality_rules.log_ratios(odd, F.col("doc_id") == 5)
    assert len(ratios) == quality_rules.BUCKETS
    for row in quality_rules.judge_quality(odd, ratios).collect():
        w, lines = words(row.text), [x for x in (row.text or "").split("\n") if words(x)]
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        repeated = {k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
        assert row.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert row.found == "x" and row.kept is not None
    assert set(quality_rules.log_ratios(none, F.lit(True))) == {0.0}
    assert quality_rules.judge_quality(none, ratios).count() == 0


def test_texts_unlike_the_trusted_ones_are_dropped(spark):
    junk = "zz$$ qq%% xx&& " * 2 + " ".join(f"k{i}$$" for i in range(40))
    docs = spark.createDataFrame([(i, f"{PROSE} {PROSE.lower()[::-1]} item{i}") for i in range(30)] + [(99, junk)],
                                 "doc_id bigint, text string")
    ratios = quality_rules.log_ratios(docs, F.col("doc_id") < 30)
    assert [r.doc_id for r in quality_rules.judge_quality(docs, ratios).where("not kept").collect()] == [99]


def test_every_text_labelled_as_good_counts_as_trusted(spark, scratch):
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("item"), F.col("id") % 5000, F.lit(" sold")).alias("text"))
    good = docs.where("doc_id % 12 > 0")
    good.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    want = quality_rules.log_ratios(docs, F.col("doc_id") % 12 > 0)
    assert jobs.quality_ratios(spark, scratch, docs) == pytest.approx(want)
    assert jobs.quality_ratios(spark, scratch, docs, block=9000) == pytest.approx(want)


def test_near_duplicates_match_all_pairs(spark, odd, none):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40)
    values = sorted({int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 63, (6, 2))})
    links = near_duplicates.near_links(spark.createDataFrame([(v,) for v in values], "fp bigint"))
    got = {r.node: r.root for r in components.components(links).collect()}
    root = {v: v for v in values}
    for _ in values:
        new = {v: min(root[o] for o in values if (v ^ o).bit_count() <= 2) for v in values}
        if new == root:
            break
        root = new
    assert {v: got.get(v, v) for v in values} == root

    found = near_duplicates.group_near_duplicates(odd)
    assert found.count() == len(ODD)
    assert {r.component for r in found.where("doc_id in (1, 2, 3)").collect()} == {1}
    assert near_duplicates.group_near_duplicates(none).count() == 0


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The Quick brown Fox jumps over the lazy dog the quick brown fox"
    w = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(len(w) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_duplicates.fingerprint(text) == want
    assert near_duplicates.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert near_duplicates.fingerprint(None) == near_duplicates.fingerprint(" ") == 0


def test_leaks_are_found_with_other_numbers_and_names(spark, odd):
    item = "A baker in Lyon sold 120 loaves and then sold 35 more loaves before noon, how many loaves were sold by her today?"
    other = item.replace("120", "777").replace("35", "12").replace("Lyon", "Turin")
    broken = "A clerk has 5 pens and gives 5 pens away to the same old friend every single long week of the year"
    texts = [(1, f"{PROSE} {item} {PROSE}"), (2, f"{PROSE} {other}"), (3, PROSE), (4, broken.replace("5 pens and", "6 pens and")),
             (5, broken.replace("5", "8")), (6, None)]
    benchmark = spark.createDataFrame([(10, item), (11, broken), (12, None), (13, "")], "item_id bigint, text string")
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 10), (2, 10), (5, 11)}
    assert decontamination.find_leaks(odd, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_need_most_slots_of_the_matched_words_to_agree(spark):
    item = "Anna buys 3 red apples and 5 green pears at the old market before she walks all the way home again"
    partial = "the tall farmer sold 9 hens and 9 ducks to the man from the next village over the hill, then he went on"
    texts = [(1, item.replace("3", "4").replace("5", "4")),  # two values of the question fall together
             (2, partial.replace("sold 9 hens and 9 ducks", "sold 7 hens and 8 ducks")[33:] + " " + PROSE),
             (3, f"{PROSE} Yesterday we asked what is 12 times 12 in class"), (4, "We asked what is 12 times 13 in class")]
    benchmark = spark.createDataFrame([(10, item), (11, partial), (12, "what is 7 times 7")], "item_id bigint, text string")
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 10), (2, 11), (3, 12)}


def test_very_short_items_must_be_the_whole_text(spark):
    benchmark = spark.createDataFrame([(1, "Hello!"), (2, "what is 7 times 7 here")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "I said hello to my neighbour"), (2, "hello"), (None, "they ask what is 8 times 8 here")],
                                 "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(2, 1), (None, 2)}


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers.
    text = "Pay to DE89 3704 0044 0532 0130 00 BIC COBADEFF or NL91ABNA0417164300 2027, not DE89 3704 0044 0532 0130 01 BIC"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    spans = personal_data.find_personal_data(docs).first().found.iban
    assert [text[s.start:s.stop] for s in spans] == ["DE89 3704 0044 0532 0130 00", "NL91ABNA0417164300"]
    assert personal_data.redact(docs).first().text.startswith("Pay to <iban> BIC COBADEFF or <iban> 2027, not DE89")


def test_personal_data_places_and_redaction(spark, odd, none):
    text = ("😀 mail jo.b@a-b.example.com_x@c.example.org now, host 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, "
            "not 4111 1111 1111 1112; call +44 20 7946 0958. IBAN GB82 WEST 1234 5698 7654 32, id 12345678901234")
    rows = spark.createDataFrame([(1, text), (2, "7" * 50_000), (3, "1 " * 30_000), (4, "a" * 200_000)], "doc_id bigint, text string")
    found = personal_data.find_personal_data(rows).orderBy("doc_id").collect()
    kinds = {k: [text[s.start:s.stop] for s in getattr(found[0].found, k)] for k in ("email", "ip", "card", "phone", "iban")}
    assert kinds == {"email": ["jo.b@a-b.example.com", "_x@c.example.org"], "ip": ["10.0.0.255"], "card": ["4111 1111 1111 1111"],
                     "phone": ["+44 20 7946 0958"], "iban": ["GB82 WEST 1234 5698 7654 32"]}
    assert all(not spans for row in found[1:] for spans in row.found)
    clean = personal_data.redact(rows).orderBy("doc_id").collect()
    assert clean[0].text.startswith("😀 mail <email><email> now, host <ip> or 10.0.0.256, card <card>, not 4111 1111 1111 1112; call <phone>")
    assert clean[1].text == "7" * 50_000
    listed = personal_data.find_personal_data(odd).select(personal_data.span_list(F.col("found"), ("email",)).alias("s"))
    assert {r.s for r in listed.collect()} == {""} and personal_data.redact(none).count() == 0
    assert hashlib.sha256(b"").hexdigest() == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]


def test_rendezvous_shards_move_only_to_the_new_one(spark, odd):
    keys = spark.range(20_000).select("id", sharding.rendezvous_shard(F.col("id"), [1, 1, 2]).alias("a"),
                                      sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("b")).toPandas()
    assert (keys.b[keys.a != keys.b] == 3).all()
    assert np.allclose(keys.a.value_counts(normalize=True).sort_index(), [0.25, 0.25, 0.5], atol=0.02)
    placed = ranks.numbered(odd.select("doc_id", sharding.rendezvous_shard(F.col("doc_id"), [1, 1]).alias("shard")), "shard",
                            ["doc_id"], "slot").toPandas()
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard").slot)


def test_packing_is_gapless_and_near_the_lower_bound(spark, odd, none):
    pieces = packing.pack_documents(odd, capacity=64).toPandas()
    encoder = packing._encoder(f"{__import__('os').environ['TOKENIZER_DIR']}/{packing.RANKS_FILE}")
    for row in pieces.itertuples():
        assert zlib.crc32(np.asarray(row.ids, "<u4").tobytes()) == row.ids_crc32 and len(row.ids) == row.length
    first = pieces[pieces.doc_id == 5].sort_values("piece")
    assert encoder.decode(np.concatenate(first.ids.to_list())[:-1].tolist()) == ODD[4][1]
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64
    assert packing.pack_documents(none).count() == 0

    rng = np.random.default_rng(2)
    lengths, counts = np.unique(np.minimum(256, rng.lognormal(4, 1, 200_000).astype(int) + 1), return_counts=True)
    plan = packing.plan_sequences(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), 256)
    assert plan.sequence.max() < 1.01 * (lengths * counts).sum() / 256


def test_tokens_equal_those_of_the_reference_tokenizer(spark):
    import os

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ours, theirs = packing._encoder(f"{folder}/{packing.RANKS_FILE}"), Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in [PROSE, "  two  spaces\n\n\ttab", "Zażółć 😀 1234", "a<|endoftext|>b", "don't we'll"]:
        assert ours.encode(text, allowed_special="all") == theirs.encode(text, add_special_tokens=False).ids


def test_endless_white_space_is_packed_like_any_text(spark):
    import os

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{packing.TOKENIZER_FILE}")
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "plain"]
    pieces = packing.token_pieces(spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        ids = [t for p in pieces if p.doc_id == i for t in p.ids]
        assert ids == [*library.encode(text, add_special_tokens=False).ids, packing.END_ID]


def test_pages_lose_their_template_and_keep_the_article(spark):
    def page(i):
        return (f"<html><head><title>t</title></head><body><div class='menu'>home</div><div>Printed by the Daily Post</div><div><h1>News "
                f"{i}</h1><p>Fresh &amp; new  text <b>{i}</b> of<br>the day {'x' * i}</p></div><div class=comments>Nice {i}!</div><footer>f{i}</footer>")

    rows = [(i, f"http://a.example.com/{i}", page(i)) for i in range(20)] + [
        (20, "http://b.example.com/", "<article><h1>Only</h1><p>one<script>var a='</p>'</script> page<p>here</article><p>out"),
        (21, None, None), (22, "", "plain text"), (22, "", "plain text")]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and texts[7] == "News 7\nFresh & new text 7 of the day xxxxxxx"
    assert (texts[20], texts[21], texts[22]) == ("Only\none page\nhere", "", "plain text")


def test_template_texts_are_found_among_many_changing_ones(spark):
    def page(i):
        changing = "".join(f"<p>Paragraph {k} of story {i}</p>" for k in range(20))
        return f"<div id='post-{i}' class='entry post-{i}'>{changing}<p>All rights reserved</p></div><section id=s{i}>Sent from the newsroom</section>"

    rows = [(i, f"http://a.example.com/{i}", page(i)) for i in range(500)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(found) == 500
    assert all(r.text == "\n".join(f"Paragraph {k} of story {r.page_id}" for k in range(20)) for r in found)


def test_articles_stay_whatever_the_elements_around_them_are_called():
    def text(html):
        return [t.text for t in page_text._Page(html).blocks()]

    assert text("<main class='content has-sidebar'><p>Story</p></main>") == ["Story"]
    assert text("<div id=page class='right-sidebar'><p>Story</p></div><div class=sidebar>More</div>") == ["Story"]
    assert text("<div class=search><article>Story <span class=share>Share</span> ends</article></div>") == ["Story ends"]
    assert text("<article>Story</article><div class=comments><article>Nice</article></div>") == ["Story"]
    assert text("<form id=page><div class=menu>Home</div><article>Story</article><form>Reply</form></form>") == ["Story"]
    assert text("<form id=page><div class=menu>Home</div><div>Story <b>ends</b></div></form>") == ["Story ends"]
    assert text("<p>Story</p><form><p>Your name</p></form>") == ["Story"]
    assert text("<div class=search><main class=related>Story<div class=ad>Buy</div></main></div>") == ["Story"]


def test_classifiers_learn_and_score_every_row(spark, odd):
    rng = np.random.default_rng(3)
    calm = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(600):
        text = " ".join(rng.choice(calm, 30))
        rows.append((i, f"{text} vileword{i % 3}" if i % 4 == 0 else text, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    labels = docs.where("doc_id < 400").select("doc_id", "label")
    for module, score in ((toxicity, toxicity.toxicity_score), (quality_model, quality_model.quality_score)):
        model = module.fit(docs.where("doc_id < 400").drop("label"), labels, label="label")
        held = docs.where("doc_id >= 400").withColumn("p", score(F.col("text"), model)).toPandas()
        low, high = held.p[held.label == 0], held.p[held.label == 1]
        assert (low.median() < high.median()) and np.mean(high.to_numpy()[:, None] > low.to_numpy()) > 0.9
        assert odd.select(score(F.col("text"), model).alias("p")).where("p between 0 and 1").count() == len(ODD)
        module.fit(docs.limit(0).drop("label"), labels.limit(0), label="label")


def test_forest_removes_false_secrets(spark, odd):
    def key(i):
        return hashlib.sha1(str(i).encode()).hexdigest()  # made-up keys

    findings = [('token = "', key(i), "", 1) for i in range(60)] + [("commit ", key(-i), "", 0) for i in range(60)] + [
        ("see ", f"/usr/lib/file{i}.html", "", 0) for i in range(60)]
    model = secret_scan.fit(spark.createDataFrame(findings, "before string, match string, after string, label int"), trees=10)
    text = f'see /usr/lib/file123.html then token = "{key("new")}" and commit {key("old")}'
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    found = secret_scan.find_secrets(docs, model).collect()
    assert [(r.doc_id, text[r.start:r.stop]) for r in found] == [(1, key("new"))]
    assert secret_scan.find_secrets(odd, model).count() == 0


def test_pipeline_tells_rows_apart_without_their_ids(spark, scratch):
    item = "A baker sold many loaves and then sold some more loaves before noon, how many loaves were sold by her today?"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    other = "Seven sailors mended their torn nets beside the harbour wall until the evening tide came in again."
    rows = [(1, PROSE), (2, PROSE), (2, other), (None, other), (None, item), (None, item), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, scratch)
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == [(0, item), (1, PROSE), (2, other), (3, "")]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == sorted((i or 0, t) for i, t in rows if t != item)
    # A table read from files needs no copy for its row numbers.
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    assert sorted(r.text for r in corpus_pipeline.keep_one_of_each(spark, docs, scratch).collect()) == sorted({t for _, t in rows})
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert clean.columns == docs.columns and clean.count() == len(rows) - 2


def test_short_lettered_and_assigned_secrets_are_proposed(spark):
    # All values are made up for this test.
    text = ("TOKEN=abc123def456abc123def456 password: hu!nter@2. MY_LONG_SERVICE_SECRET_NAME='qwertyuiopasdfghjklz' "
            "see ?token=Zx9kQ&page=2 and dGhpcyBpcyBhIHRlc3Q1== by Author: John")
    found = secret_scan.candidates(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert all(text[r.start:r.stop] == r.match for r in found)
    assert [r.match for r in found] == ["abc123def456abc123def456", "hu!nter@2", "MY_LONG_SERVICE_SECRET_NAME=", "qwertyuiopasdfghjklz",
                                        "Zx9kQ", "dGhpcyBpcyBhIHRlc3Q1=="]
    assert found[0].before == "TOKEN=" and found[3].before.endswith("SECRET_NAME='")


def test_few_pieces_are_packed_by_the_linear_program():
    # Filling from the longest piece down would leave room beside every piece of 51.
    plan = packing.plan_sequences({51: 300, 27: 300, 26: 300, 23: 600}, 100)
    assert plan.sequence.max() < 480


def test_tokens_of_known_kinds_are_told_from_code(spark):
    def key(i, n):
        return hashlib.sha512(str(i).encode()).hexdigest()[:n]  # made-up keys

    kinds = [lambda i: ("use ", f"ghp_{key(i, 36)}", 1), lambda i: ("see ", f"eyJ{key(i, 20)}.eyJ{key(-i, 20)}.x{key(i, 9)}", 1),
             lambda i: ("db://app:", f"{key(i, 7)}!", 1), lambda i: ("token = ", f"settings.{'abcdefgh'[i % 8]}uth.token", 0),
             lambda i: ("see ", f"/usr/lib/file{i}.html", 0), lambda i: ("commit ", key(i, 40), 0)]
    findings = [(b, m, "", y) for i in range(40) for b, m, y in (kind(i) for kind in kinds)]
    model = secret_scan.fit(spark.createDataFrame(findings, "before string, match string, after string, label int"), trees=20)
    # The service token and the code are of kinds that the findings lack.
    secrets = [f"glpat-{key('a', 20)}", f"eyJ{key('b', 30)}.eyJ{key('c', 30)}.{key('d', 30)}", "pa55-word"]
    text = f"use {secrets[0]} or {secrets[1]} at postgres://admin:{secrets[2]}@host/db with token = process.env.ACCESS_TOKEN and commit {key('e', 40)}"
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), model).collect()
    assert [r.match for r in found] == secrets


def test_trees_are_matched_in_order_and_by_tag():
    # 1 div (2 ul, 3 p), 4 div against 1 div (3 p), 5 section, 4 div (6 p).
    page = page_text._Tree([1, 2, 3, 4], [0, 1, 1, 0], ["div", "ul", "p", "div"])
    wrapper = page_text._Tree([11, 13, 15, 14, 16], [0, 11, 0, 0, 14], ["div", "p", "section", "div", "p"])
    assert page_text.match_trees(page, wrapper) == {0: 0, 1: 11, 3: 13, 4: 14}
    assert page_text.match_trees(page, page) == {p: p for p in page.tags}


def test_large_and_deep_trees_are_matched():
    def chain(start, n):
        return page_text._Tree([*range(start, start + n)], [0, *range(start, start + n - 1)], ["div"] * n)

    def fan(start, n):
        return page_text._Tree([*range(start, start + n)], [0] * n, ["p", "div"] * (n // 2))

    for shape in (chain, fan):
        assert page_text.match_trees(shape(1, 1500), shape(5001, 1500)) == {0: 0, **{i: i + 5000 for i in range(1, 1501)}}


def test_pages_with_class_names_of_their_own_share_a_wrapper(spark):
    def page(i):
        # Nothing in tags or classes says what a block is, and the classes are other ones on every page.
        a, b, c = (hashlib.md5(f"{k}{i}".encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop")) for k in "abc")
        extra = f"<div class='x{a}'><div>Breaking {i}</div></div>" if i % 5 == 0 else ""
        return (f"<div class='{a}'><ul><li>Home<li>Sport</ul></div>{extra}<section class='{b}'><h1>Title {i}</h1><p>Story number {i} is told here"
                f" at length.</p></section><div class='{c}'><p>Printed by the Daily Post</p></div>")

    rows = [(i, f"http://a.example.com/{i}", page(i)) for i in range(40)]
    texts = {r.page_id: r.text for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert all(texts[i] == f"Title {i}\nStory number {i} is told here at length." for i in range(40) if i % 5)
    assert all(texts[i] == f"Breaking {i}\nTitle {i}\nStory number {i} is told here at length." for i in range(0, 40, 5))
