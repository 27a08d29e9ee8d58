SELECT _id, extension FROM files
