"""Deploy archived models to production."""

from __future__ import annotations

from pyspark.sql import SparkSession

from modsift.functions.times import utc_now
from modsift.jobs.training import BUNDLE_FOLDER
from modsift.models.bundle import Bundle, BundleError
from modsift.sources.folders import Folder, Location, unique_name

HISTORY_FOLDER = "_production"
NOTE_PREFIX = "deployment-"


class DeploymentRegistry:
    """Track the production build using a deployment history stored in the model archive.

    A deployment record only references a build, so its model, vocabulary and padding settings change
    together. To roll back, redeploy the earlier build.
    """

    def __init__(self, spark: SparkSession, archive: Location):
        self.archive = Folder(spark, archive)
        self._history = self.archive / HISTORY_FOLDER

    def build(self) -> str:
        if not (deployment_files := self._history.children(NOTE_PREFIX)):
            raise BundleError(f"no build of {self.archive} has been deployed")
        return deployment_files[-1].read_json()["build_number"]

    def bundle(self, build: str) -> Bundle:
        return Bundle.load(self.archive.spark, self.archive / build / BUNDLE_FOLDER)

    def deploy(self, build: str) -> None:
        """Deploy a build with a single rename. Reject incomplete or untrained bundles, leaving production unchanged."""
        if not self.bundle(build).classifier.trained:
            raise BundleError(f"the model of build {build} has learned nothing")
        staging_file = self._history / unique_name("draft")
        staging_file.write_json(
            {"build_number": build, "deployed_at": utc_now().isoformat()}
        )
        staging_file.move_to(
            self._history
            / f"{NOTE_PREFIX}{len(self._history.children(NOTE_PREFIX)) + 1:06d}.json"
        )
