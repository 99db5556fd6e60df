import random

import pytest

from tillworks.llm.queries import TOKENIZER
from tillworks.llm.vocabulary import Vocabulary
from tillworks.sources.files import read_dataset


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER)


@pytest.fixture(scope="session")
def sample_texts(spark, sample_data):
    return dict(
        read_dataset(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
