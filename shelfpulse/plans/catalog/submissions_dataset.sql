SELECT learningObjectId AS lo_id, collection, timestamp FROM submissions
