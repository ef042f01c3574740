"""Credential spans; every key, password and address here is made up for the tests."""

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from slotlake.llm.credentials import REACH, find_credentials, linked, meets

ACCESS = "AKIA" + "Q7" * 8
KEY = "wJalrXUtnFEMI/K7MDENG+bPxRfiCYzEXAMPLEKEY"
HEX = "0123456789abcdef" * 2
FAR = " word" * REACH


def found(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    got = find_credentials(spark.createDataFrame(rows, "doc_id long, text string, spans string, body int")).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    return [[(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in sorted(got)]


def test_strong_parts_are_always_reported(spark):
    texts = [None, "", "nothing", f"é🙂 token = \"{HEX}\" end", "PassWord: short", "PASSWORD:'sixsix' api_key=a.b-c_d apikey:", f"{ACCESS} AKIA12345",
             "password= token:abcdefg", f"ſecret=abcdef {HEX[:23]} x{HEX[:24]}g", "token=abcdef" * 3 + FAR * 50 + f" {HEX}"]
    assert found(spark, texts) == [
        [], [], [], [("assign", f'token = "{HEX}'), ("hex", HEX)], [], [("assign", "PASSWORD:'sixsix"), ("assign", "api_key=a.b-c_d")],
        [("access", ACCESS)], [], [("hex", HEX[:24])], [("assign", "token=abcdef" + "token=abcdef" * 2), ("hex", HEX)]]


def test_weak_parts_need_their_complements(spark):
    login, host = "user=reader", "db.example.com:5432"
    texts = [KEY, login, host, f"{KEY} {host}", f"{ACCESS} {KEY}", f"{ACCESS}{FAR} {KEY}", f"{login} password=sixsix", f"{login} {KEY} {host}",
             f"{ACCESS} https://api.example.com/v1", f"https://api.example.com {ACCESS} {HEX}", "ofverylongwordswithoutanydigitsinthem " + ACCESS]
    kinds = [[kind for kind, _ in spans] for spans in found(spark, texts)]
    assert kinds == [[], [], [], [], ["access", "key"], ["access"], ["login", "assign"], ["login", "key", "endpoint"],
                     ["access"], ["endpoint", "access", "hex"], ["access"]]


def test_parts_of_different_documents_do_not_meet(spark):
    assert found(spark, [ACCESS, KEY] * 20) == [[("access", ACCESS)], []] * 20
    assert find_credentials(spark.createDataFrame([], "doc_id long, text string")).collect() == []


INTERVALS = st.lists(st.tuples(st.integers(0, 50), st.integers(1, 9)), max_size=12)


@given(INTERVALS, INTERVALS)
def test_interval_join_equals_trying_all_pairs(parts, asked):
    as_array = lambda spans: np.array([(s, s + n) for s, n in spans], np.int64).reshape(-1, 2)
    a, b = as_array(parts), as_array(asked)
    assert meets(a, b[:, 0], b[:, 1]).tolist() == [any(s < e2 and e > s2 for s, e in a) for s2, e2 in b]
    assert linked(np.zeros(len(b), int), b[:, 0], b[:, 1]).all()
    assert re.fullmatch(r"AKIA\w{16}", ACCESS)
