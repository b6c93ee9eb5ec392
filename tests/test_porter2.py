from patronlens.functions.porter2 import stem

# Words and their stems under the published Porter2 rules.
CASES = {
    "love": "love", "loved": "love", "loves": "love", "loving": "love",
    "caresses": "caress", "ponies": "poni", "ties": "tie", "cries": "cri", "gaps": "gap",
    "gas": "gas", "kiwis": "kiwi", "agreed": "agre", "feed": "feed", "hopping": "hop",
    "hoped": "hope", "luxuriating": "luxuri", "generously": "generous", "happy": "happi",
    "cry": "cri", "by": "by", "say": "say", "relational": "relat", "conditional": "condit",
    "digitizer": "digit", "vietnamization": "vietnam", "hopefulness": "hope",
    "sensibiliti": "sensibl", "electrical": "electr", "replacement": "replac",
    "adoption": "adopt", "effective": "effect", "dying": "die", "news": "news",
    "skies": "sky", "inning": "inning", "succeeded": "succeed", "children's": "children",
    "'tis": "tis", "yes": "yes", "obeyed": "obey", "controlling": "control",
}


def test_known_stems():
    wrong = {w: (stem(w), s) for w, s in CASES.items() if stem(w) != s}
    assert not wrong


def test_short_and_odd_words_pass_through():
    assert stem("a") == "a"
    assert stem("3-pack") == "3-pack"
    assert stem("") == ""
