"""Synthetic phone system test data with one old and one recent record of each type."""

from callsweep.sources.schemas import DEFAULT_LAYOUT
from tests.support import days_ago, to_epoch_seconds

OLD, YOUNG = days_ago(100), days_ago(89.5)
MEDIA_ROOT = DEFAULT_LAYOUT.media_root
MAILBOX_DIR = f"{DEFAULT_LAYOUT.voicemail_root}/a.test/100"
LOG_DIR = DEFAULT_LAYOUT.log_dir

SMALL_SYSTEM = {
    "domains": [("a", "a.test", True), ("b", "b.test", False)],
    "retention_policies": [
        (1, "daily", 95, "exclude", "b.test"),
        (2, "daily", 1, "include", "typo.test"),
        (3, "daily", 30, "all", None),
    ],
    "call_recordings": [
        ("old", "a", OLD, MEDIA_ROOT, "old.wav", 5),
        ("young", "a", YOUNG, MEDIA_ROOT, "room.wav", 5),
    ],
    "xml_cdr": [
        ("old", "a", OLD, MEDIA_ROOT, "room.wav", "inbound", "Ann", "+9990001", 60),
        ("old", "a", OLD, MEDIA_ROOT, "room.wav", "inbound", "Ann", "+9990001", 60),
        ("other", "b", OLD, None, None, "local", "Bo", "+9990002", 10),
        ("young", "a", YOUNG, None, None, "inbound", "Cy", "+9990003", 30),
    ],
    "fax_files": [
        ("old", "a", OLD, f"{MEDIA_ROOT}/../old.tif"),
        ("young", "a", YOUNG, None),
    ],
    "fax_logs": [("old", "a", OLD), ("young", "a", YOUNG)],
    "voicemails": [("box", "a", "100")],
    "voicemail_messages": [
        ("old", "box", "a", to_epoch_seconds(OLD)),
        ("young", "box", "a", to_epoch_seconds(YOUNG)),
    ],
    "media_files": [
        (f"{MEDIA_ROOT}/old.wav", 7),
        (f"{MEDIA_ROOT}/old.wav", 7),
        (f"{MEDIA_ROOT}/stray.wav", 1),
    ],
    "voicemail_files": [
        (MAILBOX_DIR, "msg_old.wav", 3),
        (MAILBOX_DIR, "msg_young.wav", 3),
    ],
    "log_files": [
        ("node", LOG_DIR, "switch.log.1", True, 9, YOUNG),
        ("node", LOG_DIR, "switch.log.2", True, 9, OLD),
    ],
}
