{{dated_text}}
