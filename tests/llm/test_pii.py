import hashlib
import random
import re

from pulseline.llm import pii


def brute(text):
    """The four patterns as written, one plain search each."""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub("[^0-9]", "", m[0])
        total = sum(int(c) if i % 2 == 0 else sum(divmod(int(c) * 2, 10)) for i, c in enumerate(reversed(d)))
        if 14 <= len(d) <= 19 and total % 10 == 0:
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def test_plain_spans_equal_the_patterns():
    rng = random.Random(3)
    # Made-up strings that crowd the patterns' characters together.
    parts = ["a", "b.c", "@", ".", "1", "12", "255", "256", "0007", " ", "-", "+", "(", ")", "é", "x@y.z", "1.2.3.4", "4111111111111111", "+1 (555) 010-9999", "_", "%"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert sorted(pii.plain_spans(text)) == sorted(brute(text)), text


# Made-up identifiers in disguise, with the source text each span must cover.
DISGUISES = [
    ("write jane.doe (at) mail [dot] example [dot] org today", "email", "jane.doe (at) mail [dot] example [dot] org"),
    ("é write jane at mail dot example dot org.", "email", "jane at mail dot example dot org"),
    ("jаne@mail.example.org", "email", "jаne@mail.example.org"),
    ("call plus one five five five zero one zero nine nine nine nine now", "phone", "plus one five five five zero one zero nine nine nine nine"),
    ("１0.0.0.1 is home", "ip", "１0.0.0.1"),
    ("write jane (at) example dot com today", "email", "jane (at) example dot com"),
    ("write jane at example [dot] com today", "email", "jane at example [dot] com"),
    ("write jane@example dot com today", "email", "jane@example dot com"),
    ("write jane dot doe at mail.example dot com today", "email", "jane dot doe at mail.example dot com"),
    ("host 192 dot 168 dot 1 dot 20 is up", "ip", "192 dot 168 dot 1 dot 20"),
    ("host 192.168 [dot] 1 dot 20 is up", "ip", "192.168 [dot] 1 dot 20"),
    ("call +1 415 nine eight seven 6543 now", "phone", "+1 415 nine eight seven 6543"),
    ("call plus one four one five 555 2671 now", "phone", "plus one four one five 555 2671"),
    ("call +1 (four one five) 555-2671 now", "phone", "+1 (four one five) 555-2671"),
    ("card 4111 one one one one 1111 111 one.", "card", "4111 one one one one 1111 111 one"),
    ("host one nine two dot 168 dot one dot 20", "ip", "one nine two dot 168 dot one dot 20"),
    ("card ４111 1111 1111 1111 one day", "card", "４111 1111 1111 1111"),
]


def test_disguised_spans_lie_on_the_source_characters():
    for text, kind, source in DISGUISES:
        base = pii.plain_spans(text)
        spans = [(k, text[s:e]) for k, s, e in base + pii.disguised_spans(text, base)]
        assert (kind, source) in spans, (text, spans)


def test_a_stray_digit_word_is_no_part_of_a_whole_number():
    text = "Call +1 415 555 2671, one of our numbers."  # made up
    base = pii.plain_spans(text)
    assert base == [("phone", 5, 20)] and pii.disguised_spans(text, base) == []


def test_clean_text_stays_clean():
    for text in ["We met at noon. A dot on the map, at one or two places.", "one, two, three, four", "Привет, как дела? Это dot at.", "at dot at dot", "A dot. Meet me at example.com (at noon)."]:
        assert pii.disguised_spans(text, []) == []


def test_long_runs_take_linear_time():
    for text in ["a" * 10**6 + "@", "1" * 10**6, "a@" * 10**5, "1." * 10**5, "+1" * 10**5, "one " * 10**5, "a dot " * 10**5, "1 dot " * 10**5, "a at b dot " * 10**5, "1 one " * 10**5]:
        pii.disguised_spans(text, pii.plain_spans(text))


def test_table(spark):
    # Made-up rows: nulls, repeats and a column whose name clashes with a result.
    text = "mail x@y.example.org"
    docs = spark.createDataFrame([(1, text, 1), (1, text, 2), (2, None, 3), (None, "", 4)], "doc_id long, text string, spans int")
    rows = pii.find_personal_data(docs).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "2", "None"]
    one = next(r for r in rows if r.doc_id == 1)
    assert (one.n_email, one.spans, one.masked) == (1, "email:5:20", "mail <email>")
    assert one.base_sha256 == hashlib.sha256(b"email:5:20").hexdigest()
    assert pii.find_personal_data(docs.limit(0)).count() == 0
