"""Jobs that write tables to storage.

Each job writes to ``output_dir``, which defaults to a new directory in the cluster's shared
storage. All jobs are safe to interrupt at any point and rerun.
"""

from shelfpulse.plans.loading.documents import (
    import_file_documents,
    object_version_history,
    objects_index_merge,
)
from shelfpulse.plans.loading.exporting import (
    export_all_datasets,
    export_catalog_formats,
)
from shelfpulse.plans.loading.importing import (
    import_binary_id_tables,
    import_catalog_exports,
)
from shelfpulse.plans.loading.page_log import daily_views_upsert, land_page_views
from shelfpulse.plans.loading.saved_reports import (
    report_archive_merge,
    report_rows_flatten,
)

__all__ = [
    "daily_views_upsert",
    "export_all_datasets",
    "export_catalog_formats",
    "import_binary_id_tables",
    "import_catalog_exports",
    "import_file_documents",
    "land_page_views",
    "object_version_history",
    "objects_index_merge",
    "report_archive_merge",
    "report_rows_flatten",
]
