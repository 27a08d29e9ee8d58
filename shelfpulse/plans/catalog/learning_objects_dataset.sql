SELECT * FROM learning_objects
