"""Message decoding checked against a plain-Python decoding of every delivery."""

import base64
import binascii
import json
import os

import pyarrow.parquet as pq

from countylake.plans import acquire, messages

FIELDS = ("id", "gcs_bucket", "url", "filename", "fileprefix")


def _str(obj, key):
    v = obj.get(key)
    return v if isinstance(v, str) else None


def expected_acquire(body):
    try:
        env = json.loads(body)
    except ValueError:
        return "no_message", {}
    if not isinstance(env, dict) or "message" not in env:
        return "no_message", {}
    msg = env["message"]
    if not isinstance(msg, dict) or "data" not in msg:
        return "no_data", {}
    data = msg["data"]
    if not isinstance(data, str):
        return "bad_encoding", {}
    try:
        text = base64.b64decode(data, validate=True).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError, ValueError):
        return "bad_encoding", {}
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", {}
    if not isinstance(obj, dict):
        return "bad_json", {}
    fields = {k: _str(obj, k) for k in FIELDS}
    if "id" not in obj:
        return "no_id", fields
    if "gcs_bucket" not in obj:
        return "no_gcs_bucket", fields
    return None, fields


def expected_load(body):
    try:
        env = json.loads(body)
    except ValueError:
        return "no_message", {}
    if not isinstance(env, dict) or "message" not in env:
        return "no_message", {}
    msg = env["message"]
    if not isinstance(msg, dict) or not isinstance(msg.get("attributes"), dict):
        return "no_attributes", {}
    attrs = msg["attributes"]
    fields = {k: _str(attrs, k) for k in FIELDS}
    if "id" not in attrs:
        return "no_id", fields
    if "gcs_bucket" not in attrs:
        return "no_gcs_bucket", fields
    return None, fields


def _rows(folder):
    return pq.read_table(os.path.join(folder, "ingest_messages.parquet")).to_pylist()


def test_decode_acquire_matches_python(spark, sf001):
    got = {
        (r["message_id"], r["received_at"].isoformat()): r
        for r in messages.decode_acquire_frame(spark.read.parquet(f"{sf001}/ingest_messages.parquet")).collect()
    }
    rows = [r for r in _rows(sf001) if r["subscription"] == "data-ingest"]
    assert len(got) == len(rows)
    for r in rows:
        reason, fields = expected_acquire(r["body"])
        g = got[(r["message_id"], r["received_at"].replace(tzinfo=None).isoformat())]
        assert g["reject_reason"] == reason, (r["body"], g)
        assert g["workflow_id"] == fields.get("id")
        for k in ("gcs_bucket", "url", "filename", "fileprefix"):
            assert g[k] == fields.get(k), (k, r["body"], g)


def test_decode_load_matches_python(spark, sf001):
    got = {
        (r["message_id"], r["received_at"].isoformat()): r
        for r in messages.decode_load_frame(spark.read.parquet(f"{sf001}/ingest_messages.parquet")).collect()
    }
    rows = [r for r in _rows(sf001) if r["subscription"] == "data-loaded"]
    assert len(got) == len(rows)
    for r in rows:
        reason, fields = expected_load(r["body"])
        g = got[(r["message_id"], r["received_at"].replace(tzinfo=None).isoformat())]
        assert g["reject_reason"] == reason, (r["body"], g)
        assert g["workflow_id"] == fields.get("id")
        for k in ("gcs_bucket", "filename", "fileprefix"):
            assert g[k] == fields.get(k), (k, r["body"], g)


def test_payload_round_trip(spark, sf001):
    df = messages.encode_request_payloads_frame(spark.read.parquet(f"{sf001}/ingest_messages.parquet"))
    accepted = {
        r["message_id"]: r
        for r in messages.accepted_requests(spark.read.parquet(f"{sf001}/ingest_messages.parquet")).collect()
    }
    for row in df.collect():
        assert "\n" not in row["payload"]
        obj = json.loads(base64.b64decode(row["payload"], validate=True).decode("utf-8"))
        req = accepted[row["message_id"]]
        want = {k: req["workflow_id" if k == "id" else k] for k in FIELDS}
        assert obj == {k: v for k, v in want.items() if v is not None}
        reason, fields = expected_acquire(json.dumps({"message": {"data": row["payload"]}}))
        assert reason is None and all(fields[k] == obj.get(k) for k in FIELDS)


def test_year_fanout_has_26_years_per_request(spark, sf001):
    df = messages.year_fanout_manifest_frame(spark.read.parquet(f"{sf001}/ingest_messages.parquet"))
    per = {r["message_id"]: r["n"] for r in df.groupBy("message_id").count().withColumnRenamed("count", "n").collect()}
    assert per and set(per.values()) == {26}
    years = sorted(r["year"] for r in df.where(df.message_id == next(iter(per))).collect())
    assert years[:3] == [1989, 1993, 1995] and years[-1] == 2018


def test_each_message_is_parsed_once(spark, sf0001):
    """A filter on decoded fields must not repeat the parsing of the texts that they come from."""
    deliveries = spark.read.parquet(f"{sf0001}/ingest_messages.parquet")

    def parsings(frame):
        return frame._jdf.queryExecution().optimizedPlan().toString().count("parseJson")

    once = messages.decode_acquire_frame(deliveries)
    requests = messages.accepted_requests(deliveries)
    assert parsings(requests) == parsings(once) == 2  # the envelope and the request in it
    stored = messages.stored_requests(deliveries)
    assert parsings(acquire.single_url_fetches(stored)) == 0
    assert sorted(stored.collect()) == sorted(requests.collect())
