import pytest

from tellerhouse.llm.tokenizer import Vocabulary
from tellerhouse.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_file()
