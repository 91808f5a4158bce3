"""Reports over a folder of tables against plain Python, on odd rows made up here; all personal data are invented."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tickwise.llm import jobs, packing

LONG = " ".join(f"word{i % 700} of the story" for i in range(1500))
TEXTS = {1: None, 2: "", 3: " \n\t", 4: "one", 5: "the cat sat on the mat " * 9, 6: "Zażółć 😀 gęślą jaźń " * 40, 7: LONG, 8: LONG + " end",
         9: "Mail a.b@example.com or x@y.z.example, call +49 (30) 1234-5678 from 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111",
         10: "a line that repeats\na line that repeats\n\n# $ % &\nand some more words to reach the least number of words here"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en") for i, t in TEXTS.items()], "doc_id bigint, text string, lang string").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(7, 1, 0), (4, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_rule_report(spark, folder):
    for r in jobs.rule_quality(spark, folder).collect():
        text, w = TEXTS[r.doc_id] or "", words(TEXTS[r.doc_id])
        seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        repeated = {k for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (r.base_failed and r.kept)


def test_near_duplicate_report(spark, folder):
    def fingerprint(text):
        w = [x.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for x in words(text)]
        shingles = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in TEXTS.items()}
    root = {i: i for i in TEXTS}
    for _ in TEXTS:
        root = {i: min(root[j] for j in TEXTS if (prints[i] ^ prints[j]).bit_count() <= 2) for i in TEXTS}
    found = jobs.near_duplicate_groups(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", root[i]) for i in TEXTS}


def test_personal_data_report(spark, folder):
    def luhn(digits):
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m)

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    for r in jobs.personal_data_spans(spark, folder).collect():
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, TEXTS[r.doc_id] or "") if good(m.group())]
                 for k, (p, good) in kinds.items()}
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, spans.values()))
        listed = ",".join(s for found in spans.values() for s in found)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) - {""} <= set(r.spans.split(","))


def test_shard_report(spark, folder):
    rows = jobs.sharded_documents(spark, folder).collect()
    for r in rows:
        text = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 8, zlib.crc32(text), "key") and r.grown_shard in (r.shard, 24)
    assert len(rows) == len(TEXTS) and sorted((r.shard, r.slot) for r in rows) == sorted(
        (s, k) for s, n in Counter(r.shard for r in rows).items() for k in range(n))


def test_packing_report(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    rows = jobs.packed_documents(spark, folder).collect()
    for i, text in TEXTS.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 1024))) and sum(r.length for r in pieces) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
