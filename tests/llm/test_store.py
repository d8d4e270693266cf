from types import SimpleNamespace

from pitwall.llm import store


def test_unset_folder_is_made_once():
    """A stand-in session without the setting: the context keeps the folder that the first call makes."""
    made = []
    context = SimpleNamespace(setCheckpointDir=made.append, getCheckpointDir=lambda: made[-1] if made else None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert store.shared_folder(session) == store.shared_folder(session) == made[0]
    assert len(made) == 1


def test_given_folder_is_used():
    session = SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    assert store.shared_folder(session) == "hdfs:///shared"
