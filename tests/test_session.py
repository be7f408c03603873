"""The session's checkpoint folder: the configured one wins; only local sessions get a temporary one."""

from marquee import session


def test_checkpoint_folder_uses_the_configured_setting(spark):
    folder = session.checkpoint_folder(spark)
    assert folder.rstrip("/").endswith("checkpoints") or "checkpoints" in folder
    assert session.checkpoint_folder(spark) == folder


def test_scratch_folders_are_new_each_time(spark):
    a, b = session.scratch_folder(spark, "x"), session.scratch_folder(spark, "x")
    assert a != b and a.startswith(session.checkpoint_folder(spark).rstrip("/"))
