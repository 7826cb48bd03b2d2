"""Archives written, read back and salvaged after damage. The damage is made on purpose."""

import base64
import gzip
import hashlib
import random

from tradelake.llm.warc import read_archives, salvage, write_archives


def digest(payload):
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


def test_round_trip_with_revisits(spark, tmp_path):
    payloads = ["a", "b\r\n\r\nWARC/1.1\r\n", "a", None, "", "é" * 200_000, "a", "漢"]
    rows = [(i, f"http://x/{i}\r\nWARC-Type: x", p, "n") for i, p in enumerate(payloads)]
    rows += [(None, None, "b", "n"), (7, "http://x", "漢", "n")]
    pages = spark.createDataFrame(rows, "id long, url string, payload string, digest string")
    for compression in ("none", "gzip"):
        path = f"{tmp_path}/{compression}"
        write_archives(pages, path, compression=compression)
        found = {(r.record_id, r.payload_digest): r for r in read_archives(spark, path).collect()}
        assert read_archives(spark, path).count() == len(rows)
        for number, _, payload, _ in rows:
            row = found[f"<urn:page:{'' if number is None else number}>", digest(payload)]
            same = [n for n, _, p, _ in rows if (p or "") == (payload or "") and n is not None]
            assert row.problem is None and row.payload_bytes == len((payload or "").encode())
            if number == max(same, default=None) or not same:
                assert (row.record_type, bytes(row.payload)) == ("response", (payload or "").encode())
            else:
                assert (row.record_type, row.refers_to) == ("revisit", f"<urn:page:{max(same)}>")


def made_record(number, payload):
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{number}>\r\nContent-Type: text/plain\r\n"
    head += f"WARC-Payload-Digest: sha1:{digest(payload)}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return f"{head}{payload}\r\n\r\n".encode()


def test_salvage_recovers_records_behind_damage():
    records = [made_record(i, f"payload {i} " * 20) for i in range(6)]
    broken = [
        records[0],
        records[1].replace(b"payload 1", b"payl0ad 1", 1),
        records[2],
        b"\x00noise WARC/1.1\r\n",
        records[3][:-30],
        records[4],
        records[5].replace(b"Content-Length: ", b"Content-Length: 9"),
    ]
    found = list(salvage(b"".join(broken)))
    assert [r.get("record_id") or r["problem"] for r in found] == ["<0>", "digest", "<2>", "version", "<4>", "terminator"]
    assert sum(r["length"] for r in found) == sum(map(len, broken))
    packed = [gzip.compress(r) for r in records]
    packed[1] = packed[1][:40] + b"\xff\xff" + packed[1][42:]
    packed[3] = packed[3][:-9]
    found = list(salvage(b"".join(packed)))
    assert [r["record_id"] for r in found if "record_id" in r] == ["<0>", "<2>", "<4>", "<5>"]
    assert [r["problem"] for r in found if "problem" in r] == ["member", "member"]
    assert list(salvage(b"")) == []


def test_damage_costs_only_the_records_it_hits(spark, tmp_path):
    noise = random.Random(3)
    pages = [(i, f"http://x/{i}", "".join(noise.choices("abcdefgh", k=2000))) for i in range(40)]
    pages.append((40, "http://x/40", "a" * (17 << 20)))
    write_archives(spark.createDataFrame(pages, "id long, url string, payload string").coalesce(1), f"{tmp_path}/a", compression="gzip")
    (data,) = [path.read_bytes() for path in tmp_path.glob("a/part-*")]
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 41
    places = [r["offset"] for r in salvage(data)]
    hurt = bytearray(data)
    hurt[places[20] + 400] ^= 255
    found = list(salvage(bytes(hurt)))
    assert sum("problem" in r for r in found) == 1 and sum("record_id" in r for r in found) == 40


def test_sound_records_of_a_damaged_member_are_kept():
    noise = random.Random(4)
    records = [made_record(i, "".join(noise.choices("abcdefgh", k=2000))) for i in range(30)]
    member = gzip.compress(b"".join(records))
    place = len(member) // 2
    for hurt in (member[:place], member[:place] + bytes([member[place] ^ 255]) + member[place + 1 :]):
        found = list(salvage(hurt + gzip.compress(records[0])))
        names = [r["record_id"] for r in found if "record_id" in r]
        assert names[:13] == [f"<{i}>" for i in range(13)] and names[-1] == "<0>"
        assert [r["problem"] for r in found if "problem" in r] == ["member"]


def test_headers_of_any_length_are_read():
    record = made_record(1, "payload").replace(b"Content-Type", b"WARC-Target-URI: http://x/" + b"a" * (2 << 20) + b"\r\nContent-Type")
    (found,) = salvage(record)
    assert found["record_id"] == "<1>" and len(found["url"]) == (2 << 20) + 9
