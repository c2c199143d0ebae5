{{file_tweets}}
