"""Surrogates, page text and text fingerprints."""

import re
import time

from turnstile.llm import digests, page_layouts, page_text, surrogates


def replaced(spark, texts, secret="a test secret"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.replace_personal_data(docs, secret).orderBy("doc_id").collect()]


def test_surrogates_keep_format_and_coreference(spark):
    # All persons, numbers and keys here are made up for the test.
    texts = ["write to Jane.Roe@mail.example.com or JANE.ROE@mail.example.com", "call +1 (017) 555-7713, that is (017) 555-7713",
             "card 4111 1111 1111 1111 or 4111111111111111", "from 10.1.2.3 to 233.254.104.120 in version 3.",
             'token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"', "Mr. John Smith met Mrs Anna Smith. Mr Smith left.", None, "", "nothing here"]
    new = replaced(spark, texts)
    assert new[6:] == texts[6:] and replaced(spark, texts) == new and replaced(spark, texts, "another") != new
    mails = [w for w in new[0].split() if "@" in w]
    assert mails[0].lower() == mails[1].lower() and mails[1].isupper() is False and mails[0].endswith(".com")
    phones = new[1][5:].split(", that is ")
    assert phones[0] == "+1 " + phones[1] and "555-7713" not in new[1]
    card = new[2].split(" or ")[1]
    digits = [int(d) for d in reversed(card)]
    assert new[2] == f"card {card[:4]} {card[4:8]} {card[8:12]} {card[12:]} or {card}" and card != "4111111111111111"
    assert sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    assert all(int(o) < 256 for w in new[3].split() if w.count(".") == 3 for o in w.split(".")) and "version 3." in new[3]
    words = new[5].replace(".", "").split()
    assert words[2] == words[6] == words[8] != "Smith" and words[5].endswith("a") and not words[1].endswith("a")


def test_surrogates_for_european_forms(spark):
    # All persons, numbers and addresses here are made up for the test.
    pairs = [("+33 1 23 45 67 89", "01 23 45 67 89"), ("+33 6 12 34 56 78", "06.12.34.56.78"), ("+49 30 1234567", "030 1234567"),
             ("+49 (0)89 7654321", "089/7654321"), ("+34 612 345 678", "612 345 678"), ("+34 91 234 56 78", "91 234 56 78"),
             ("2001:db8::ff00:42:8329", "2001:DB8::FF00:42:8329"), ("fe80:0:0:0:1ff:fe23:4567:890a", "FE80:0:0:0:1FF:FE23:4567:890A"),
             ("3782 822463 10005", "3782-822463-10005")]
    plain = lambda text: "".join(c for c in text.lower() if c.isalnum())
    layout = lambda text: "".join("x" if c.isalnum() else c for c in text)
    for (a, b), new in zip(pairs, replaced(spark, [f"use {a} or {b}, 20 times" for a, b in pairs])):
        c, d = new.removeprefix("use ").removesuffix(", 20 times").split(" or ")
        assert (layout(c), layout(d)) == (layout(a), layout(b)) and c != a and d != b
        assert plain(c)[-8:] == plain(d)[-8:] != plain(a)[-8:]
    titles = ["Dr.", "Prof.", "Mme", "Sr.", "Sra.", "Herr Prof. Dr.", "Dra.", "Mlle"]
    for title, new in zip(titles, replaced(spark, [f"with {t} Moreno today" for t in titles])):
        assert new.startswith(f"with {title} ") and new.endswith(" today") and "Moreno" not in new
    others = ["x[1::2] at 12:34:56", "std::dec and abc::def", "in 2019 1500 of 3000", "1 612 345 678 people", "ISBN 0-306-40615-2", "2024-01-15 10:20"]
    assert replaced(spark, others) == others


def test_a_person_is_replaced_everywhere_in_a_text(spark):
    # Invented people.
    texts = ["Mr. John Smith arrived. Later Smith left, then John Smith's dog. Smithson stayed, smith too.",
             "Mr Smith came. Mr Smith's car, O'Brien.", "Later Smith left.", "Mrs. O'Brien's and O’Brien, O'Brien!"]
    one, two, three, four = replaced(spark, texts)
    first, last = one.split()[1:3]
    last = last.rstrip(".")
    assert one == f"Mr. {first} {last} arrived. Later {last} left, then {first} {last}'s dog. Smithson stayed, smith too."
    assert "John" not in one and "Smith " not in one
    name = two.split()[1]
    assert name == last and two == f"Mr {name} came. Mr {name}'s car, O'Brien."
    assert three == texts[2]
    assert four.split()[1].removesuffix("'s") == four.split()[-1].rstrip("!") != "O'Brien"


def test_surrogates_of_endless_entities(spark):
    """Very long runs neither stop the job nor take it long, and a column may be called digest."""
    texts = ["a@b" + ".c" * 200_000, "0123456789abcdef" * 60_000, "x" * 1_000_000 + "@y.org", "Mr. " + "Ab" * 200_000, "1." * 300_000, "a:" * 300_000]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    start = time.monotonic()
    rows = surrogates.replace_personal_data(docs, "s").orderBy("doc_id").collect()
    assert time.monotonic() - start < 120
    assert [r._replaced for r in rows[:4]] == [1, 1, 1, 1] and {r.digest for r in rows} == {"mine"}
    assert all(r.text != t and len(r.text) == len(t) for r, t in zip(rows[:4], texts))


def test_surrogates_stay_distinct(spark):
    """More short addresses than a random draw could keep apart."""
    texts = [f"host 1.2.{i}.{j}" for i in range(1, 10) for j in range(1, 60)]
    new = replaced(spark, texts)
    assert len(set(new)) == len(texts) and not set(new) & set(texts)


def test_odd_documents_keep_their_columns(spark, odd_docs):
    out = surrogates.replace_personal_data(odd_docs, "s")
    assert out.columns == [*odd_docs.columns, "_replaced"] and out.count() == odd_docs.count()
    assert surrogates.replace_personal_data(odd_docs.limit(0), "s").count() == 0


def test_model_on_held_out_layouts():
    model, right, total = page_text.default_model(), 0, 0
    for page in page_layouts.labelled_pages(200, seed=2):
        nodes, states = page_text.PageTree(page).nodes, []
        for node, p in zip(nodes, model.marginals(nodes)):
            states.append(node.label == "yes" if node.label else node.parent >= 0 and states[node.parent])
            if node.tag == "text":
                total += 1
                right += (p > 0.5) == states[-1]
    assert right / total > 0.97


def test_content_without_wrapping():
    """Of new pages whose content has no wrapping few come out empty, and surroundings alone hold no content."""
    model, bare, empty, alone, filled = page_text.default_model(), 0, 0, 0, 0
    for page in page_layouts.labelled_pages(1500, seed=99):
        content = f'<p {page_layouts.LABEL}="yes">'
        if content in page:
            bare += 1
            empty += not model.text(page)
            alone += 1
            filled += bool(model.text(re.sub(f"{content}.*?</p>", "", page)))
    assert bare > 100 and empty < 0.1 * bare
    assert filled < 0.1 * alone


def test_malformed_pages():
    read = page_text.default_model().text
    words = "Some words of the text, and then some more of them."
    for start in ("<head><title>t</title><body>", "<head><title>t</title>", "<html><head><meta charset=utf-8><link rel=x></head>", "<![foo[x]]>", "<![ x>", "<!DOCTYPE [x>",
                  "<!x y='", "<![CDATA[ x ]]>".replace(" ]]", "")):
        assert words in read(f"{start}<article><p>{words}</p></article>") or start.endswith("'")
    for broken in ("<!", "<![", "<![ x", "<!-", "</", "<a", "&#", "<![if !x]>", "<![endif]", "<?x"):
        assert isinstance(read(f"<p>{words}{broken}"), str) and isinstance(read(broken), str)


def test_marginals_equal_enumeration():
    """Messages give the same probabilities as summing over all states of a small tree."""
    from itertools import product
    from math import exp
    model = page_text.default_model()
    nodes = page_text.PageTree("<article><p>one two</p></article><nav><a href=/>home</a></nav>").nodes
    total, content = 0.0, [0.0] * len(nodes)
    for states in product((0, 1), repeat=len(nodes)):
        weight = 1e-6 if states[0] else 1.0
        for node, state in zip(nodes[1:], states[1:]):
            scale = 1.0 if node.clues or node.tag in page_text.NAMED else page_text.PLAIN_WEIGHT
            weight *= model.move[page_text.bond(nodes[node.parent], node)][2 * states[node.parent] + state]
            weight *= exp(scale * sum(model.odds.get(c, 0.0) for c in page_text.clues_of(node))) if state else 1.0
        total += weight
        content = [c + weight * s for c, s in zip(content, states)]
    assert all(abs(a - b / total) < 1e-9 for a, b in zip(model.marginals(nodes), content))


def test_page_text(spark):
    html = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
            "<article><h1>A &amp; B</h1><p>one\n  two<br>three<p><b>four</b></article><div class='comments'><p>nice post</p></div></body></html>")
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<div><<>&#0;</p></div>")]
    out = {r.page_id: r for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[1].text == "A & B\n\none two three\n\nfour" and out[1].n_chars == 26
    assert out[2].text == out[3].text == "" and len(out) == 4


def test_formulas_stay_and_closed_drawings_end():
    read = page_text.default_model().text
    page = "<body><article><h1>Energy</h1><p>It is {} as all know.</p><p>The end of it.</p></article></body>"
    formula = ("<math><semantics><mrow><mi>E</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><mspace/><mi>m</mi></mrow>"
               "<annotation encoding='application/x-tex'>E=\\frac12 m</annotation></semantics></math>")
    for inside, text in (("<svg/>", ""), ("<math/>", ""), ("<svg><svg/><text>label</text></svg>", ""), (formula, "E=1 2m")):
        assert read(page.format(inside)) == "\n\n".join(["Energy", " ".join(f"It is {text} as all know.".split()), "The end of it."])


def test_fingerprints_tell_shared_from_other_text():
    import random
    rng = random.Random(4)
    make = lambda n: " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(n)).encode()
    for n in (40, 300, 6000):
        a, b = make(n), make(n)
        edited = a[:len(a) * 3 // 4] + b[:len(a) // 4]
        prints = [digests.fingerprint(x) for x in (a, edited, b)]
        assert digests.fingerprint(bytes(a)) == prints[0]
        assert 0.5 < digests.likeness(*prints[:2]) < 1 and digests.likeness(prints[0], prints[2]) < 0.1
    assert digests.fingerprint(b"") == "" and digests.likeness("", "") == 1 and digests.likeness("", digests.fingerprint(b"x")) == 0


def test_near_copies_of_any_length_are_alike():
    """Also where one of them counts as short and the other does not."""
    import random
    rng = random.Random(5)
    for _ in range(20):
        text = "".join(rng.choices("abcdefghilmnoprstu ", k=505)).encode()
        longer = text + b" and more"
        assert len(text) < digests.SHORT_TEXT <= len(longer)
        assert digests.likeness(digests.fingerprint(text), digests.fingerprint(longer)) > 0.5


def test_entropy_ranks_equal_counting():
    import numpy as np
    data = np.frombuffer(b"the cat sat on the mat and aaaaaaaaaa bbbbbbb " * 9, np.uint8)
    want = [int(digests.SPREAD[np.bincount(data[i:i + 64])].sum()) >> 14 for i in range(len(data) - 63)]
    assert digests.window_ranks(data, 64).tolist() == want
