"""Embedded Derby test database that runs in the Spark process and needs no server or port."""

import threading
import uuid

_DERBY_TYPES = {"string": "CLOB", "timestamp_ntz": "TIMESTAMP"}
