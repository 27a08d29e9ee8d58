SELECT cuid, username, path FROM released_index
