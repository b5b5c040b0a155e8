"""Archives, URL verdicts, quality scores and secrets. All credentials here are made up."""

import base64
import hashlib

from complaintlake.llm import quality, secret_scan, url_filter, warc
from complaintlake.session import new_run_dir

FALSE_RECORD = "x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nHTTP/"


def test_archives_keep_payloads_that_look_like_records(spark):
    pages = {1: "<p>", 2: None, 3: "", 4: "<p>", 5: FALSE_RECORD, 6: FALSE_RECORD + "é", 7: "WARC/1.0\r\n"}
    path = new_run_dir(spark, "warc")
    rows = spark.createDataFrame([(i, "http://a\r\nb" if i % 2 else None, h) for i, h in pages.items()], "page_id long, url string, html string")
    warc.write_archives(rows.coalesce(1), path)
    found = {r["page_id"]: tuple(r)[1:] for r in warc.page_records(warc.read_archives(spark, path)).collect()}
    first = {}
    for i, html in pages.items():
        first.setdefault(html or "", i)
    for i, html in pages.items():
        raw, source = (html or "").encode(), first[html or ""]
        kind = ("response", None) if source == i else ("revisit", source)
        assert found[i] == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), *kind)


def test_url_rules_and_models(spark):
    urls = ["https://A.Example.org/es/1?x", "http://example.org/en/12", "http://x.org/q", "http://shop.com/fr/a#b", "http://com/de/", "no url", None, "http://a.net"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(spark, rows).collect()}
    assert [found[i]["rule"] for i in range(8)] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None]
    assert (found[0]["host"], found[0]["path"], found[5]["host"]) == ("a.example.org", "/es/1", "")
    assert {r["verdict"] for r in found.values()} <= {"allow", "block"}


def test_url_models_tell_hosts_apart(spark):
    rows = [(i, f"http://{'good' if i % 2 else 'spam'}{i % 17}.{('com/fr' if i % 2 else 'com/de') if i < 300 else 'net/en'}/{i}") for i in range(400)]
    found = url_filter.judge_urls(spark, spark.createDataFrame(rows, "page_id long, url string")).where("rule IS NULL").collect()
    assert sum((r["verdict"] == "allow") == r["host"].startswith("good") for r in found) >= 95


def test_url_models_read_the_whole_url(spark):
    ends = ["?view=article", "?casino=bonus"]
    rows = [(i, f"http://a{i % 17}.com/{'de' if i % 2 else 'fr'}/{i}{ends[i % 2]}") for i in range(300)]
    rows += [(300 + i, f"{start}{ends[i % 2]}") for i, start in enumerate(["http://b.net/1", "http://b.net/1", "b.net/1", "b.net/1"])]
    found = {r["page_id"]: r for r in url_filter.judge_urls(spark, spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [found[300 + i]["verdict"] for i in range(4)] == ["allow", "block"] * 2
    assert (found[300]["host"], found[300]["path"], found[302]["host"]) == ("b.net", "/1", "")


def test_url_models_learn_from_all_decided_urls(spark, monkeypatch):
    learned, scores = [], url_filter._scores

    def counted(session, texts, known):
        learned.append(known.count())
        return scores(session, texts.limit(50), known.limit(50))

    monkeypatch.setattr(url_filter, "_scores", counted)
    url_filter.judge_urls(spark, spark.range(400_000).selectExpr("id AS page_id", "concat('http://a.com/fr/', id) AS url"))
    assert abs(learned[0] - 300_000) < 3_000


def test_quality_on_texts_not_learned(spark):
    rows = [(i, ("plain words in a sentence " if i % 3 else "w@@@ x### $$$ ") * (i % 40 + 1), int(i % 3 > 0)) for i in range(600)] + [(600, "", 1), (601, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = quality.scored_documents(spark, frame.drop("quality"), frame.select("doc_id", "quality")).collect()
    right = [r["predicted"] == rows[r["doc_id"]][2] for r in found if r["held_out"] and r["doc_id"] < 600]
    assert len(found) == 602 and sum(right) >= 0.98 * len(right) and all(0 <= r["score"] <= 1 for r in found)


def test_secrets_are_found_and_redacted(spark):
    keys = [f"password={hashlib.md5(str(i).encode()).hexdigest()}" for i in range(40)]
    texts = keys + [f"card 4000-1234-5678-{i:04d} paid" for i in range(40)] + [None, ""]
    rows = spark.createDataFrame([(i, t, "src", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(spark, rows).collect()}
    assert len(clean) == len(texts)
    assert all(clean[i] == "password=[secret]" for i in range(40))
    assert all(clean[i] == texts[i] for i in range(40, len(texts)))
    assert secret_scan.find_secrets(spark, rows.limit(0)).count() == 0


def test_secrets_are_judged_at_every_place(spark):
    key, other = "q7Rt2Lm9Xz4Kp1", "0001-2222-3333"
    text = f"é🙂 {key}Longer, {key} and {other}; token={key}\n{other}"
    rows = [(0, text, "src")] + [(i, f"password={hashlib.md5(str(i).encode()).hexdigest()}" if i % 2 else f"card 4000-1234-5678-{i:04d}", "src") for i in range(1, 80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = [r for r in secret_scan.candidates(documents).collect() if r["doc"] == 0]
    places = sorted((r["position"] - 1, r["value"]) for r in found)
    last = text.rindex(key)
    assert places == [(3, key + "Longer"), (text.index(key + " "), key), (text.index(other), other), (last, key), (text.rindex(other), other)]
    assert {r["before"][-6:] for r in found if r["position"] == last + 1} == {"token="}
    clean = secret_scan.redact_secrets(spark, documents).where("doc_id = 0").first()["text"]
    assert key + " " not in clean and "token=[secret]" in clean and clean.count(other) == 2


def test_copies_do_not_crowd_out_labelled_secrets(spark, monkeypatch):
    learned, features = [], secret_scan._features

    def seen(documents, findings, labelled, text_column):
        learned.extend(labelled.collect())
        return features(documents, findings, labelled, text_column)

    monkeypatch.setattr(secret_scan, "_features", seen)
    monkeypatch.setattr(secret_scan, "LEARNED_FINDINGS", 10)
    texts = [f"card 4000-1234-5678-{i % 12:04d} paid" for i in range(600)] + ["password=q7Rt2Lm9Xz4K", "password=w3Hn8Vb5Yc6D"]
    secret_scan.find_secrets(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(r["label"] for r in learned) == [0] * 10 + [1] * 2
    assert len({r["value"] for r in learned}) == 12


def test_every_place_in_a_very_long_text(spark):
    # Made-up numbers, more than fit one array of places.
    values = [f"4000-1234-{i:06d}" for i in range(20_000)]
    text = "é " + " ".join(values)
    found = sorted(secret_scan.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect(), key=lambda r: r["position"])
    assert [(r["position"], r["value"]) for r in found] == [(3 + i * 17, value) for i, value in enumerate(values)]
    for row in found:
        start, end = row["position"] - 1, row["position"] - 1 + len(row["value"])
        assert (row["before"], row["after"]) == (text[max(0, start - 40):start], text[end:end + 40])


def test_labels_prove_only_what_is_certain(spark):
    # Made-up values: words may be a password, but only after a credential's name.
    issued = "ghp_" + "a1B2" * 9
    cases = [("CorrectHorseBattery", "password=", None), ("CorrectHorseBattery", "see ", 0), ("q7Rt2Lm9", "password=", 1), ("q7Rt2Lm9", "see ", None),
             ("changeme99", "password=", 0), ("4000-1234-5678", "card ", 0), (issued, "see ", 1)]
    rows = spark.createDataFrame([(i, *case[:2]) for i, case in enumerate(cases)], "i int, value string, before string")
    assert [r["label"] for r in rows.withColumn("label", secret_scan.seed_label()).orderBy("i").collect()] == [case[2] for case in cases]


def test_issued_keys_stay_secrets_whatever_the_forest_says(spark):
    # Made-up reviewed findings that teach the forest the opposite of what the key's format says.
    issued = "ghp_" + "a1B2" * 9
    reviewed = [("", issued[:-2] + f"{i:02d}", "see ", 0) for i in range(30)] + [("", f"{i:012d}", "id ", 1) for i in range(30)]
    reviewed = spark.createDataFrame(reviewed, "path string, value string, before string, label int")
    found = secret_scan.find_secrets(spark, spark.createDataFrame([(1, f"see {issued} now")], "doc_id long, text string"), reviewed).collect()
    assert [(r["value"], r["secret"], r["probability"] < 0.5) for r in found] == [(issued, True, True)]
