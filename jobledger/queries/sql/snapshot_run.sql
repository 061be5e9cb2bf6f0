SELECT * FROM snapshotted
