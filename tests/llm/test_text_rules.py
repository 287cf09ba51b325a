"""Quality, personal data and secrets against plain readings of their rules.  All texts are made up for the tests."""

import re
from collections import Counter
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from sitepulse.llm import host_quality, pii, secrets


def plain(pattern: str, text: str, passes=lambda m: True, flags: int = 0) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(pattern, text, flags) if passes(m)]


def digits(match) -> str:
    return re.sub(r"[^0-9]", "", match[0])


@settings(max_examples=400, deadline=None)
@given(st.text("ab.@-_+%1 \né", max_size=40) | st.text("0123459. -+()", max_size=40) | st.from_regex(
    r"\A(([a-z]{1,3}@[a-z]{1,3}\.[a-z]{2}|4111 1111 1111 1111|[0-9]{1,3}(\.[0-9]{1,3}){3}|\+[0-9 ]{8,18})[ ,x]?){1,4}\Z"))
def test_base_personal_data(text):
    found = {kind: [s[1:3] for s in pii.personal_data(text) if s[0] == kind] for kind in pii.BASE}
    assert found == {
        "email": plain(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text),
        "ip": plain(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": plain(r"[0-9]([\x20-]?[0-9])+", text, lambda m: 14 <= len(digits(m)) <= 19 and pii.luhn(digits(m))),
        "phone": plain(r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 10 <= len(digits(m)) <= 15),
    }


def test_checksums_and_context():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    kinds = lambda text: [s[0] for s in pii.personal_data(text) if s[0] not in pii.BASE]
    assert kinds("Bank account GB82 WEST 1234 5698 7654 32 please") == ["iban"]
    assert kinds("Bank account GB83 WEST 1234 5698 7654 32 please") == []
    assert kinds("her social security number is 123-45-6789") == ["national_id"]
    assert kinds("part 123-45-6789 of the order") == []


def test_bank_accounts_among_other_capitals():
    found = lambda text: [text[a:b] for a, b in pii.accounts(text)]
    belgian, austrian = "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201"  # examples of the format, not real accounts
    for text in (f"{belgian} EUR", f"{belgian} INVOICE 2024", f"REF1 AB13 {belgian} BIC"):
        assert found(text) == [belgian]
    assert found(f"{belgian} {austrian} EUR") == [belgian, austrian]
    assert found("BE69 5390 0754 7034 EUR") == []


@settings(max_examples=400, deadline=None)
@given(st.from_regex(r"\A((Password|api_key|APIKEY|token|Key)[\"' ]{0,2}[:=] ?\"?[a-z0-9=/]{2,8}|AKIA[A-Z0-9]{14,18}|[0-9a-f]{22,26}|[ a-z:=]){1,6}\Z"))
def test_base_secrets(text):
    found = {kind: [s[1:3] for s in secrets.secrets(text) if s[0] == kind] for kind in secrets.BASE}
    assign = (r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
              r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    assert found == {
        "assign": plain(assign, text, lambda m: len(m[2]) >= 6),
        "access": plain(r"AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 20),
        "hex": plain(r"[0-9a-f]+", text, lambda m: len(m[0]) >= 24),
    }


def test_guess_costs_rank_passwords():
    easy = ["password1", "qwertyuiop", "aaaaaaaaaaaa", "19840312", "letmein2019", "abcabcabcabc", "P@ssw0rd"]
    hard = ["x9$Kq!vT2#mW", "7fQz-81Lk_pR0d"]
    assert max(map(secrets.guess_cost, easy)) < secrets.STRONG < min(map(secrets.guess_cost, hard))


def test_secrets_in_context_and_redaction():
    text = 'The login x9$Kq!vT2#mW works; password = "hunter2hunter2", the login procedure too.'
    assert [s[0] for s in secrets.secrets(text)] == ["assign", "credential"]
    assert secrets.redacted(text) == 'The login [credential] works; password = "[assign]", the login procedure too.'
    assert secrets.redacted("nothing here") == "nothing here"


def test_credentials_are_redacted_whole_wherever_they_are_announced():
    # All values are made up for the test.
    assert secrets.redacted("password=Summer2024!xK9#vQ2 ok") == "password=[credential] ok"
    assert [s[0] for s in secrets.secrets("password=Summer2024!xK9#vQ2 ok")] == ["assign", "credential"]
    assert secrets.redacted('{"api_key":"Summer2024!xK9#vQ2","user":"bob"}') == '{"api_key":"[credential]","user":"bob"}'
    assert secrets.redacted("the password is Kx!vQr$zLp@Wm now") == "the password is [credential] now"
    assert secrets.redacted("secret password is hG7$kQ!2xZ#p now") == "secret password is [credential] now"
    for prose in ("The password is case-sensitive here.", "login ServletRequest", "authorization procedures apply"):
        assert secrets.redacted(prose) == prose


def test_long_secrets_are_redacted_to_their_end():
    token = ".".join(sha256(bytes([i])).hexdigest().upper() for i in range(5))  # made up for the test
    assert secrets.redacted(f"Authorization: Bearer {token} was sent") == "Authorization: Bearer [credential] was sent"
    assert secrets.secrets(f"token={token}")[0][3] == secrets.guess_cost(token) > secrets.guess_cost(token[:256])


def measured(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)})
    lines, seen, double = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            double += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), double, repeated,
            len(words) < 10 or 100 * repeated > 20 * len(words))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é#", " ", " ", " ", "\n", "\n\n", "\t", "a b a b a b"]), max_size=60).map("".join))
def test_quality_measures(text):
    assert host_quality.measure(text) == measured(text)


def test_operators_on_odd_tables(docs, no_docs, texts):
    for operator, column in ((pii.with_personal_data, "pii"), (secrets.with_secrets, "secrets")):
        rows = operator(docs).collect()
        assert len(rows) == len(texts) and all(r[column] == [] for r in rows)
        assert operator(no_docs).collect() == [] and operator(docs).columns == [*docs.columns, column]
    quality = host_quality.with_verdicts(host_quality.with_measures(docs)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.base_failed) for r in quality) == sorted(
        (i or 0, *[measured(t or "")[k] for k in (0, 5)]) for i, t, _ in texts)
    assert host_quality.with_verdicts(host_quality.with_measures(no_docs)).collect() == []


def test_hosts_that_nearly_always_fail_lose_the_rest(spark):
    good = " ".join(f"word{i}" for i in range(12))
    rows = [(i, "short", "bad") for i in range(300)] + [(300, good, "bad")] + [(301 + i, good, "good") for i in range(300)]
    docs = spark.createDataFrame(rows + [(601, "short", "good"), (602, good, None)], "doc_id long, text string, source string")
    kept = {r.doc_id for r in host_quality.without_poor_documents(spark, docs, "").collect()}
    assert kept == {*range(301, 601), 602}
