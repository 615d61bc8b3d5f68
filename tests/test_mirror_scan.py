"""Listing a mirror on disk, level by level."""

from sitegraph.sources import mirror


def test_every_file_is_listed_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mirror, "ENTRIES_AT_ONCE", 2)
    want = {
        ("a_test", "", "_index"),
        ("a_test", "", "top.html"),
        *(("a_test", "deep/er/still", f"{i}.txt") for i in range(7)),
        ("a_test", "deep", ".hidden"),
        ("b_test", "x y", "é.temp"),
    }
    for folder, directory, name in want:
        path = tmp_path / folder / "crawled" / directory
        path.mkdir(parents=True, exist_ok=True)
        (path / name).write_text("made up")
    (tmp_path / "b_test" / "crawled" / "empty").mkdir()
    (tmp_path / "b_test" / "crawled" / "loop").symlink_to(tmp_path / "b_test")
    (tmp_path / "no_site").mkdir()
    (tmp_path / "stray.txt").write_text("not in a site folder")
    got = [tuple(r) for r in mirror.scan_mirror(spark, str(tmp_path), parallelism=3).collect()]
    assert len(got) == len(want) and set(got) == want


def test_no_mirror_has_no_files(spark, tmp_path):
    assert mirror.scan_mirror(spark, str(tmp_path / "absent")).count() == 0
