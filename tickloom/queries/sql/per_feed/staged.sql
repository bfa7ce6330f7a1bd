SELECT * REPLACE ({finite}) FROM stage_{feed}
