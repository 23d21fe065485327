"""Registry of jobs and reports that can be run by name on a directory of tables.

Each takes ``(spark, data_dir)`` and keyword arguments, and returns a DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from callsweep.audits import files, splits, volume
from callsweep.estimates import forecast, sizes, summaries
from callsweep.jobs import (
    archive,
    daily,
    drills,
    intake,
    manifests,
    offboarding,
    partitioned,
    policy,
    schedule,
    usage,
    work_orders,
)
from callsweep.reports import policies, previews, replay, requests, storage, what_if

NAMED_JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        policy.retention_run,
        policy.clean_recordings_and_cdr,
        policy.clean_fax,
        policy.clean_voicemail_messages,
        policy.clean_rotated_logs,
        schedule.daily_schedule_run,
        schedule.resolve_tenant_cutoffs,
        intake.validate_purge_requests,
        drills.run_with_failed_job,
        drills.resume_stopped_run,
        daily.consecutive_daily_runs,
        partitioned.purge_partitioned_cdr,
        archive.archive_and_restore_cdr,
        usage.usage_totals_before_purge,
        offboarding.offboard_disabled_tenants,
        manifests.file_removal_manifest,
        manifests.voicemail_files_to_remove,
        manifests.shared_file_conflicts,
        manifests.unsafe_manifest_paths,
        manifests.apply_removal_manifest,
        work_orders.removal_work_orders,
        previews.cdr_survivors,
        previews.never_purged_rows,
        previews.purge_preview_by_tenant,
        previews.expiry_calendar,
        previews.caller_erasure_outlook,
        previews.mailbox_purge_summary,
        what_if.scope_mode_counts,
        what_if.retention_what_if,
        what_if.local_time_cutoffs,
        policies.policy_problems,
        policies.policy_tenant_scope,
        policies.overridden_policies,
        policies.schedule_change_impact,
        policies.unaddressable_tenants,
        requests.normalize_purge_requests,
        requests.unknown_requested_domains,
        requests.purge_request_impact,
        replay.replay_purge_requests,
        storage.reclaimable_bytes_by_tenant,
        storage.retention_days_for_budget,
        storage.directory_space_after_purge,
        storage.log_space_by_node,
        files.orphan_media_files,
        files.missing_media_files,
        files.stranded_voicemail_files,
        splits.recording_cdr_mismatches,
        splits.fax_history_split_by_purge,
        splits.call_chains_split_by_purge,
        volume.purge_audit_sample,
        volume.purge_volume_spikes,
        summaries.approx_purge_counts,
        summaries.approx_purged_callers,
        summaries.approx_age_quantiles,
        forecast.forecast_tenant_volume,
        sizes.estimate_recording_sizes,
    )
}
