import os
import subprocess
import sys
from unittest.mock import patch

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.piece_model import default_model_path

UNPICKLE_TASKS_SCRIPT = "import pathlib, pickle; [pickle.loads(task.read_bytes()) for task in pathlib.Path().iterdir()]"


@pytest.fixture(scope="package", autouse=True)
def tasks_load_without_the_library(tmp_path_factory):
    """Capture the functions sent to executors and check at teardown that they unpickle without importing tillhouse."""
    tasks_dir = tmp_path_factory.mktemp("tasks")
    original_dumps = CloudPickleSerializer.dumps

    def serialize_and_capture(serializer, task) -> bytes:
        pickled = original_dumps(serializer, task)
        # A large task is pickled twice: first directly, then as a Broadcast handle that only an executor can load.
        if not isinstance(task, Broadcast):
            (tasks_dir / str(len(pickled))).write_bytes(pickled)
        return pickled

    with patch.object(CloudPickleSerializer, "dumps", serialize_and_capture):
        yield
    isolated_script = (
        f"import sys; sys.modules['tillhouse'] = None; {UNPICKLE_TASKS_SCRIPT}"
    )
    subprocess.run([sys.executable, "-c", isolated_script], cwd=tasks_dir, check=True)


@pytest.fixture(scope="session")
def corpus_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.path.dirname(default_model_path())


@pytest.fixture(scope="session")
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=default_model_path())
