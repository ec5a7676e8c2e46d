"""Make the package importable by Python workers.

Jobs that run Python on executors (the stateful streams) need ``cardwatch``
there.  Deployments usually install it or pass it with ``--py-files``; when
it is not importable this zips the package into the shared checkpoint folder
and adds it with ``addPyFile``, once per session.
"""

from __future__ import annotations

import os
import uuid
import zipfile

from cardwatch import config

_SHIPPED_CONF = "spark.cardwatch.pyfiles.shipped"


def ship_package(spark) -> None:
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    root = config.checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if not local.startswith("/"):
        # Not a local path: the package must be installed on the executors.
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = os.path.join(local, "cardwatch-pyfiles")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"cardwatch-{uuid.uuid4().hex[:12]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_CONF, "true")
