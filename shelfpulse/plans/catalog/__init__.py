"""Analyst-facing datasets built from the catalogue and directory tables."""

from shelfpulse.plans.catalog.datasets import (
    collections_dataset,
    directory_resources_dataset,
    directory_users_dataset,
    downloads_dataset,
    files_dataset,
    learning_objects_dataset,
    learning_objects_indexed,
    name_dimensions,
    organizations_dataset,
    ratings_dataset,
    released_object_paths,
    scan_documents,
    submissions_dataset,
    users_dataset,
)

__all__ = [
    "collections_dataset",
    "directory_resources_dataset",
    "directory_users_dataset",
    "downloads_dataset",
    "files_dataset",
    "learning_objects_dataset",
    "learning_objects_indexed",
    "name_dimensions",
    "organizations_dataset",
    "ratings_dataset",
    "released_object_paths",
    "scan_documents",
    "submissions_dataset",
    "users_dataset",
]
