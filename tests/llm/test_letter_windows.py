"""Windows over the letters of texts; each belongs to its own text."""

import numpy as np
import pandas as pd
import pytest

from seriesmill.llm import toxicity
from seriesmill.llm.letters import letter_codes


@pytest.mark.parametrize(
    "text,letters", [("ab", " ab "), ("Ab, cd!", " ab cd "), ("  x  ", " x "), ("", " "), (None, " "), ("7!", " ")]
)
def test_one_blank_around_and_between_words(text, letters):
    assert "".join(map(chr, letter_codes(text))) == letters


def test_a_text_scores_the_same_among_others():
    # Made up: "zor" stands for an insult.
    plain = [f"the {a} {b} waits near the old stone bridge" for a in ("grey", "calm", "tall") for b in ("boat", "horse", "guard")]
    toxic = [f"zor {t}" for t in plain]
    model = toxicity.train(pd.DataFrame({"text": plain * 4 + toxic * 4, "toxic": [0] * 36 + [1] * 36}))
    texts = [plain[0], toxic[1], plain[2], None, toxic[3], "", "zor"]
    together = toxicity._Scorer(model).scores(texts)
    alone = np.array([toxicity._Scorer(model).scores([t])[0] for t in texts])
    assert together.tolist() == alone.tolist()
    assert (together > 0.5).tolist() == [False, True, False, False, True, False, True]
