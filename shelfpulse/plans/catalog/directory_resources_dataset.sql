SELECT _id, name AS "Name", status AS "Status", url AS "URL", notes AS "Notes",
    list_transform(r.organizations, lambda id:
        CASE WHEN map_contains(organization_names, id) THEN organization_names[id]
            ELSE 'Unknown Organization (' || coalesce(id, 'None') || ')' END) AS "Organizations",
    category AS "Category", created_at AS "Created"
FROM directory_resources r LEFT JOIN id_times USING (_id), names
