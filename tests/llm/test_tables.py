"""The jobs over a folder of tables: every column they return, on rows with odd ones among them."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sitegraph.llm import embeddings, language, packing, pii, repeats, secrets, simhash, url_filter
from sitegraph.llm.tokens import TOKENIZER, read_file
from test_near_duplicates import groups, slow_fingerprint

LAST = 2**63 - 1
# Made-up identifiers and a made-up token.
PERSONAL = "write to é a.b@mail.test or +49 (30) 1234567, 10.0.0.255, 4111 1111 1111 1111"
TOKEN = "token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\" used"


def digest(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def all_rows(rows):
    return [*rows, (70, PERSONAL, "en", "src", 1), (71, TOKEN, "en", "src", 1)]


@pytest.fixture(scope="module")
def items(rows):
    some = {r[0]: r[1] for r in rows if r[1]}
    return [(1, " ".join(some[2].split()[3:16]).upper()), (20, some[0]), (3, "É a"), (4, None), (5, "...")]


@pytest.fixture(scope="module")
def tables(spark, all_rows, items, docs):
    from sitegraph.session import new_work_dir

    folder = new_work_dir(spark, "tables")
    pages = [
        (1, "http://a.de/x", '<html lang="de"><p>der und die das</p><script>the and of'), (2, "http://shop.example.com/en/1?x", "<html>"),
        (3, None, None), (4, "no scheme", "<p>&amp;</p>"),
    ]
    vectors = [(i, v) for i, v in enumerate([[1.0, 0.0], [2.0, 0.1], [0.0, 1.0], [0.0, 0.0], None, [1.0, 0.0]])]
    for name, rows, schema in (
        ("documents", all_rows, docs.schema), ("benchmark", items, "item_id long, text string"),
        ("pages", pages, "page_id long, url string, html string"), ("embeddings", vectors, "vec_id long, embedding array<float>"),
    ):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_personal_data(spark, tables, all_rows):
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9]){11,18}", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    want = Counter()
    for doc_id, text, *_ in all_rows:
        found = {kind: [m.span() for m in re.finditer(p, text or "")] for kind, p in forms.items()}
        spans = sorted((a, i, b) for i, kind in enumerate(forms) for a, b in found[kind])
        want[doc_id, *map(len, found.values()), digest(",".join(f"{list(forms)[i]}:{a}:{b}" for a, i, b in spans))] += 1
    rows = pii.personal_data_spans(spark, tables).collect()
    assert Counter(tuple(r)[:6] for r in rows) == want
    assert next(r["spans"] for r in rows if r["doc_id"] == 70).count(":") == 8


def test_repeated_text(spark, tables, all_rows):
    texts = [(LAST if i is None else i, i, (t or "").encode()) for i, t, *_ in all_rows]
    first, want = {}, Counter()
    for place, _, text in texts:
        for k in range(len(text) - 49):
            first[text[k : k + 50]] = min(first.get(text[k : k + 50], LAST), place)
    for place, doc_id, text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < place:
                gone[k + 1 : k + 51] = True
        kept = np.frombuffer(text, np.uint8)[~gone[1:-1]].tobytes()
        want[doc_id, len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), digest(kept)] += 1
    assert Counter(map(tuple, repeats.repeated_text(spark, tables).collect())) == want


def test_fingerprint_components(spark, tables, all_rows):
    values = [slow_fingerprint(t) for _, t, *_ in all_rows]
    want = Counter()
    for group in groups(np.array([[(a ^ b).bit_count() <= 2 for b in values] for a in values])):
        least = min((all_rows[i][0] for i in group if all_rows[i][0] is not None), default=None)
        want.update((all_rows[i][0], f"{values[i]:016x}", least) for i in group)
    assert Counter(map(tuple, simhash.simhash_components(spark, tables).collect())) == want


def test_packed_documents(spark, tables, all_rows):
    tokenizer = Tokenizer.from_str(read_file(spark, TOKENIZER).decode())
    ids = defaultdict(list)
    for doc_id, text, *_ in all_rows:
        own = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        ids[doc_id, len(own)].append(own)
    rows = packing.packed_documents(spark, tables).collect()
    covered = Counter()
    for r in rows:
        own = ids[r["doc_id"], r["doc_tokens"]]
        assert r["ids_crc32"] in {zlib.crc32(o[r["start"] : r["start"] + r["length"]].tobytes()) for o in own}
        covered[r["doc_id"], r["doc_tokens"]] += r["length"]
    assert covered == {k: k[1] * len(v) for k, v in ids.items()}


def test_secrets_languages_urls_and_vectors(spark, tables, all_rows):
    found = {r["doc_id"]: (r["n_secrets"], r["secrets"]) for r in secrets.document_secrets(spark, tables).collect()}
    assert found[71] == (1, "9:49") and secrets.document_secrets(spark, tables).count() == len(all_rows)
    rows = language.text_languages(spark, tables).collect()
    assert len(rows) == len(all_rows) + 4
    page = {r["page_id"]: r for r in rows if r["page_id"]}
    assert (page[1]["host"], page[1]["declared"], page[3]["language"], page[3]["accepted"]) == ("a.de", "de", None, False)
    assert {r["language"] for r in rows} <= {"en", None}
    verdicts = {r["page_id"]: tuple(r)[1:] for r in url_filter.url_verdicts(spark, tables).collect()}
    assert verdicts[2] == ("shop.example.com", "/en/1", "example.com/en/", "block") and verdicts[3][:3] == ("", "", None)
    got = {tuple(r) for r in embeddings.embedding_duplicates(spark, tables).collect()}
    assert got == {(0, 2, 0, True), (1, 2, 0, False), (5, 2, 0, False), (2, 0, 2, True), (3, 0, 3, True), (4, 0, 4, True)}


def test_pipeline_stages_keep_other_columns(spark, tables, docs):
    clashing = docs.withColumns({c: docs.source for c in ("place", "language", "spans", "fingerprint", "component", "row", "words", "value")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, clashing, tables).columns == clashing.columns, name
        assert stage(spark, clashing, tables).count() <= docs.count()
    packed = corpus_pipeline.run(spark, tables)
    assert packed.count() > 0 and packed.where("length > 1024").count() == 0
