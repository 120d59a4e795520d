SELECT * FROM graded
