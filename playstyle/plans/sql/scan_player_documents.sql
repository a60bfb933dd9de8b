-- Every stored document as stored, without its store id.
SELECT sid, sname, rank, updateAt, games FROM player_docs
