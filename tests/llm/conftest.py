import pytest
from tokenizers import Tokenizer

from lapsewise.llm.queries import BYTE_VOCABULARY
from lapsewise.llm.subwords import Subwords, vocabulary_path


@pytest.fixture(scope="session")
def subwords():
    return Subwords.load(vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def library_ids(subwords):
    """A reference encoder that returns the ``tokenizers`` library's token IDs for a full text."""
    tokenizer = Tokenizer.from_str(subwords.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
